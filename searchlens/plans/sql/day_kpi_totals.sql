SELECT date, count(*)::BIGINT AS visitor_days,
       count(*) FILTER (WHERE search_flg = 1)::BIGINT AS searchers,
       count(*) FILTER (WHERE net_search_flg = 1)::BIGINT AS net_searchers,
       count(*) FILTER (WHERE u_conversion = 1)::BIGINT AS converters,
       count(*) FILTER (WHERE u_search_conversion = 1)::BIGINT AS search_converters,
       sum(user_revenue) AS revenue, sum(search_rvn) AS search_revenue, sum(net_search_rvn) AS net_search_revenue
FROM report GROUP BY date
