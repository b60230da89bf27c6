-- standalone
WITH r AS (
  SELECT row_number() OVER () AS rid, run_date, results.search_data AS sd FROM search_kpi_history
),
e AS (SELECT rid, run_date, unnest(sd) AS x FROM r),
rt AS (
  SELECT rid, run_date, x.search AS search, sum(x.freq) AS freq, sum(x.clicks) AS clicks,
         sum(x.net_revenue) AS net_revenue, sum(x.bounce) AS bounce
  FROM e GROUP BY rid, run_date, x.search
),
t AS (
  SELECT run_date, search, count(*)::BIGINT AS visitors, sum(freq)::BIGINT AS freq, sum(clicks)::BIGINT AS clicks,
         sum(net_revenue) AS net_revenue, sum(bounce)::BIGINT AS bounce
  FROM rt GROUP BY run_date, search
)
SELECT *, sum(visitors) OVER (
         PARTITION BY search ORDER BY try_strptime(run_date, '%Y%m%d')::DATE
         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS visitors_7d
FROM t
