SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, c.search, c.sku, c.revenue FROM cp c JOIN s USING (sid)
