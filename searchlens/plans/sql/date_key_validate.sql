-- standalone
WITH m AS (
  SELECT request_id, date_param,
         regexp_extract(date_param, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])', 0) AS whole,
         regexp_extract(date_param, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])', 1) AS y,
         regexp_extract(date_param, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])', 2) AS mo,
         trim(regexp_extract(date_param, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])', 3)) AS d
  FROM run_requests
),
v AS (
  SELECT request_id, date_param,
         CASE WHEN date_param IS NULL OR date_param = '' THEN 'empty'
              WHEN length(whole) > 0 AND length(whole) = length(date_param) AND y <> '0000'
                   AND try_cast(y || '-' || lpad(mo, 2, '0') || '-' || lpad(d, 2, '0') AS DATE) IS NOT NULL
              THEN 'valid' ELSE 'invalid' END AS status
  FROM m
)
SELECT request_id, date_param, status, CASE WHEN status <> 'invalid' THEN date_param END AS result FROM v
