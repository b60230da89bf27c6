SELECT s.date, p.sku, count(*)::BIGINT AS sessions, sum(p.revenue) AS revenue
FROM pb p JOIN s USING (sid) WHERE p.sku IS NOT NULL GROUP BY s.date, p.sku
