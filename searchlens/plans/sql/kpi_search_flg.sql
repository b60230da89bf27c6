SELECT fullvisitorid, date, search_flg FROM report
