SELECT fullvisitorid, date, net_search_flg FROM report
