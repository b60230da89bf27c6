-- How much one refresh job reads: the sessions its settings keep on a run date.
-- Bound parameters: :source_table, :run_date, :hostname and :network.
SELECT count(*) AS sessions,
       count(DISTINCT fullvisitorid) AS visitors,
       sum(totals.totalTransactionRevenue / 1000000D) AS revenue
FROM IDENTIFIER(:source_table)
WHERE contains(shard_name, concat('_', :run_date))
  AND shard_day(shard_name) = :run_date
  AND exists(hits, h -> h.page.hostname RLIKE :hostname)
  AND NOT lower(geonetwork.networklocation) RLIKE :network
