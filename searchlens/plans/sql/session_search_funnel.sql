SELECT date, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ent WHERE ent.sid = s.sid))::BIGINT AS searched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ent WHERE ent.sid = s.sid AND ent.click = 1))::BIGINT AS clicked,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM h WHERE h.sid = s.sid AND h.act_type = '3'))::BIGINT AS added_to_cart,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM h WHERE h.sid = s.sid AND h.act_type = '6'))::BIGINT AS bought,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ent WHERE ent.sid = s.sid AND ent.net_revenue > 0))::BIGINT AS search_bought
FROM s GROUP BY date
