, clicks AS (SELECT s.date, cs.search, cs.sku FROM cs JOIN s USING (sid)),
ranked AS (
  SELECT search, sku, row_number() OVER (PARTITION BY search ORDER BY count(*) DESC, sku) AS place
  FROM clicks WHERE date < '20260525' GROUP BY search, sku
)
SELECT c.date, count(*) AS clicks,
       count(CASE WHEN c.search IN (SELECT search FROM ranked) THEN 1 END) AS covered,
       count(CASE WHEN r.place <= 10 THEN 1 END) AS top10,
       avg(coalesce(1e0 / r.place, 0)) AS mrr
FROM clicks c LEFT JOIN ranked r ON r.search = c.search AND r.sku = c.sku
WHERE c.date >= '20260525' GROUP BY c.date
