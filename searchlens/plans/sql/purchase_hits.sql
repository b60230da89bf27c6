SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, h.hn AS hitNumber, h.pp AS pagePath, h.product
FROM h JOIN s USING (sid) WHERE h.act_type = '6'
