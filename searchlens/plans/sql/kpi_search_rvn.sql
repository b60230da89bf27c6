SELECT fullvisitorid, date, search_rvn FROM report
