-- dated: the stored history plus the run dates 20260505 to 20260511 it lacks
SELECT run_date, date, user_revenue, results.search_data AS search_data, results.search_flg AS search_flg, results.net_search_flg AS net_search_flg, results.search_rvn AS search_rvn, results.net_search_rvn AS net_search_rvn, results.u_conversion AS u_conversion, results.u_search_conversion AS u_search_conversion, results.net_clicks AS net_clicks FROM search_kpi_history
UNION ALL
SELECT '20260505' AS run_date, * FROM ({report 20260505}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260505')
UNION ALL
SELECT '20260506' AS run_date, * FROM ({report 20260506}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260506')
UNION ALL
SELECT '20260507' AS run_date, * FROM ({report 20260507}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260507')
UNION ALL
SELECT '20260508' AS run_date, * FROM ({report 20260508}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260508')
UNION ALL
SELECT '20260509' AS run_date, * FROM ({report 20260509}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260509')
UNION ALL
SELECT '20260510' AS run_date, * FROM ({report 20260510}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260510')
UNION ALL
SELECT '20260511' AS run_date, * FROM ({report 20260511}) WHERE NOT EXISTS (SELECT 1 FROM search_kpi_history WHERE run_date = '20260511')
