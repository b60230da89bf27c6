SELECT fullvisitorid, date, net_clicks FROM report
