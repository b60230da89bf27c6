, lab AS (
  SELECT sid, pos, hn,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           translate(lower(label), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'),
           '[ \t\n\r\f]+', '-', 'g'), '&', '-e-', 'g'), '[^0-9A-Za-z_-]+', '', 'g'), '--+', '-', 'g'),
           '^-+|-+$', '', 'g') AS slug
  FROM h WHERE is_search AND label IS NOT NULL
),
seq AS (
  SELECT sid, slug AS from_search, lead(slug) OVER (PARTITION BY sid ORDER BY hn ASC NULLS FIRST, pos) AS to_search
  FROM lab
),
pairs AS (SELECT * FROM seq WHERE to_search IS NOT NULL AND to_search <> from_search)
SELECT s.date, p.from_search, p.to_search, count(*)::BIGINT AS refinements, count(DISTINCT p.sid)::BIGINT AS sessions
FROM pairs p JOIN s USING (sid)
GROUP BY s.date, p.from_search, p.to_search
