SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, h.hn AS hitNumber, h.label
FROM h JOIN s USING (sid) WHERE h.is_search
