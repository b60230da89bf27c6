SELECT s.fullvisitorid, s.visitid, s.date, s.shard_name,
       coalesce(list(struct_pack(search := e.search, freq := e.freq, clicks := e.click, net_revenue := e.net_revenue,
                                 bounce := e.bounce) ORDER BY e.search) FILTER (WHERE e.search IS NOT NULL),
         []::STRUCT(search VARCHAR, freq BIGINT, clicks BIGINT, net_revenue DOUBLE, bounce BIGINT)[]) AS search_data,
       (CASE WHEN count(e.search) > 0 THEN 1 END)::BIGINT AS search_flg,
       (CASE WHEN bool_or(e.net_revenue > 0) THEN 1 END)::BIGINT AS net_search_flg,
       CASE WHEN count(e.search) > 0 THEN any_value(s.revenue) END AS search_rvn,
       sum(e.net_revenue) AS net_search_rvn,
       (CASE WHEN any_value(s.revenue) > 0 THEN 1 END)::BIGINT AS u_conversion,
       (CASE WHEN count(e.search) > 0 AND any_value(s.revenue) > 0 THEN 1 END)::BIGINT AS u_search_conversion,
       sum(CASE WHEN e.net_revenue > 0 THEN e.click END)::BIGINT AS net_clicks
FROM s LEFT JOIN ent e ON e.sid = s.sid
GROUP BY s.sid, s.fullvisitorid, s.visitid, s.date, s.shard_name
