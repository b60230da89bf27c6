SELECT fullvisitorid, date, user_revenue FROM vdr
