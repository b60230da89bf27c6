SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, c.search, list(c.sku ORDER BY c.sku) AS skus
FROM cs c JOIN s USING (sid) GROUP BY c.sid, s.fullvisitorid, s.visitid, s.date, s.shard_name, c.search
