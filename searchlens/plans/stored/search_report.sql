-- The daily search report as one Spark SQL statement over a session table.
-- Bound parameters: :source_table (a table or view name), :run_date,
-- :hostname and :network.  They are values, never pasted into the text.
-- Needs the functions of searchlens.functions.sql.  Each kept session row
-- yields one term-less row with its revenue and one row per search term;
-- terms are summed per visitor-day and term, then gathered per visitor-day.
-- inline_outer (the array is never empty) keeps Catalyst from inferring a
-- filter that would compute the entries twice.
WITH session_rows AS (
  SELECT fullvisitorid, date,
         totals.totalTransactionRevenue / 1000000D AS revenue,
         session_search_entries(hits) AS entries
  FROM IDENTIFIER(:source_table)
  WHERE contains(shard_name, concat('_', :run_date)) -- implied by the next test, and pushed to the scan
    AND shard_day(shard_name) = :run_date
    AND exists(hits, h -> h.page.hostname RLIKE :hostname)
    AND NOT lower(geonetwork.networklocation) RLIKE :network
),
term_rows AS (
  SELECT fullvisitorid, date, r.*
  FROM session_rows
  LATERAL VIEW inline_outer(concat(
    array(named_struct('search', CAST(NULL AS STRING), 'revenue', revenue, 'freq', CAST(NULL AS BIGINT),
                       'click', CAST(NULL AS BIGINT), 'net_revenue', CAST(NULL AS DOUBLE), 'bounce', CAST(NULL AS BIGINT))),
    transform(entries, e -> named_struct('search', e.search, 'revenue', CAST(NULL AS DOUBLE), 'freq', e.freq,
                                         'click', e.click, 'net_revenue', e.net_revenue, 'bounce', e.bounce)))) r
),
terms AS (
  SELECT fullvisitorid, date, search,
         sum(revenue) AS revenue, sum(freq) AS freq, sum(click) AS clicks,
         sum(net_revenue) AS net_revenue, sum(bounce) AS bounce,
         max(CASE WHEN net_revenue > 0 THEN 1L END) AS net_flag,
         sum(CASE WHEN freq > 0 AND net_revenue > 0 THEN click END) AS net_clicks,
         max(CASE WHEN freq > 0 THEN 1L END) AS searched
  FROM term_rows GROUP BY fullvisitorid, date, search
),
visitor_days AS (
  SELECT fullvisitorid, date,
         sum(revenue) AS user_revenue,
         array_sort(collect_list(named_struct('search', search, 'freq', freq, 'clicks', clicks,
                                              'net_revenue', net_revenue, 'bounce', bounce))
                    FILTER (WHERE search IS NOT NULL)) AS search_data,
         max(searched) AS searched, max(net_flag) AS net_flag,
         sum(net_revenue) AS net_rvn, sum(net_clicks) AS net_clicks
  FROM terms GROUP BY fullvisitorid, date
)
SELECT date, user_revenue, search_data,
       CASE WHEN searched = 1 THEN 1L END AS search_flg,
       net_flag AS net_search_flg,
       CASE WHEN searched = 1 THEN user_revenue END AS search_rvn,
       net_rvn AS net_search_rvn,
       CASE WHEN user_revenue > 0 THEN 1L END AS u_conversion,
       CASE WHEN searched = 1 AND user_revenue > 0 THEN 1L END AS u_search_conversion,
       net_clicks
FROM visitor_days
