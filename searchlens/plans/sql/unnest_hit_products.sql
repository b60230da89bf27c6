SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name, u.hn AS hitNumber, u.act_type AS action_type,
       u.p.productSku AS productSku, u.p.isClick AS isClick, u.p.productQuantity AS productQuantity,
       u.p.productPrice AS productPrice
FROM (SELECT sid, hn, act_type, unnest(product) AS p FROM h) u JOIN s USING (sid)
