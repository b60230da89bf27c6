SELECT fullvisitorid, date, u_search_conversion FROM report
