SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, e.search, e.net_revenue FROM ent e JOIN s USING (sid)
