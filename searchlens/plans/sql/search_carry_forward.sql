SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, m.hn AS hitNumber, m.segment, m.phrase, m.search
FROM marks m JOIN s USING (sid)
