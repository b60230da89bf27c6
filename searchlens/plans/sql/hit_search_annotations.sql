SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, m.hn AS hitNumber, m.segment, m.search,
       m.is_results, m.sku_clicked, m.bounce
FROM marks m JOIN s USING (sid)
