, clicked AS (SELECT DISTINCT search, sku FROM cs),
sizes AS (SELECT search, count(*) AS n FROM clicked GROUP BY search),
common AS (
  SELECT a.search, b.search AS other, count(*) AS shared
  FROM clicked a JOIN clicked b ON a.sku = b.sku AND a.search <> b.search GROUP BY a.search, b.search
),
alike AS (
  SELECT c.search, c.other, c.shared, c.shared / (x.n + y.n - c.shared) AS similarity
  FROM common c JOIN sizes x ON x.search = c.search JOIN sizes y ON y.search = c.other
)
SELECT search, other AS "similar",
       row_number() OVER (PARTITION BY search ORDER BY similarity DESC, shared DESC, other) AS rank, shared, similarity
FROM alike QUALIFY rank <= 10
