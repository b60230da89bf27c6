SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, m.hn AS hitNumber, m.has_click FROM marks m JOIN s USING (sid)
