SELECT fullvisitorid, date, revenue FROM s
