SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, e.search, e.freq, e.click, e.net_revenue, e.bounce
FROM ent e JOIN s USING (sid)
