-- dated: the stored history without run date 20260426 (20260518 minus 22 days)
SELECT run_date, date, user_revenue, results.search_data AS search_data, results.search_flg AS search_flg, results.net_search_flg AS net_search_flg, results.search_rvn AS search_rvn, results.net_search_rvn AS net_search_rvn, results.u_conversion AS u_conversion, results.u_search_conversion AS u_search_conversion, results.net_clicks AS net_clicks FROM search_kpi_history
WHERE run_date <> '20260426'
