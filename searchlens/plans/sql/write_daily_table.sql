-- dated: a new table holding run date 20260517 only
SELECT '20260517' AS run_date, * FROM ({report 20260517})
