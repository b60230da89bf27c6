-- every shard day: the report of each shard day D, keyed by D; the session
-- rows carry 'D|visitor' as visitor so the report groups per shard day too
SELECT split_part(fullvisitorid, '|', 1) AS run_date, date, user_revenue, search_data, search_flg,
       net_search_flg, search_rvn, net_search_rvn, u_conversion, u_search_conversion, net_clicks
FROM report
