SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, m.hn AS hitNumber, m.search, m.bounce
FROM marks m JOIN s USING (sid) WHERE m.bounce = 1
