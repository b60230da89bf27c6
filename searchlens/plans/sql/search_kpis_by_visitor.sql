SELECT fullvisitorid, date, user_revenue, search_data, search_flg, net_search_flg, search_rvn, net_search_rvn,
       u_conversion, u_search_conversion, net_clicks FROM report
