SELECT fullvisitorid, date, u_conversion FROM report
