SELECT fullvisitorid, date, net_search_rvn FROM report
