SELECT sh.search, sh.sku, count(*) AS shown, count(cs.sid) AS clicked, count(cp.sid) AS bought, sum(cp.revenue) AS revenue
FROM (
  SELECT DISTINCT sid, search, p.productSku AS sku
  FROM (SELECT sid, search, unnest(product) AS p FROM marks WHERE is_results)
  WHERE p.productSku IS NOT NULL
) sh
LEFT JOIN cs ON cs.sid = sh.sid AND cs.search = sh.search AND cs.sku = sh.sku
LEFT JOIN cp ON cp.sid = sh.sid AND cp.search = sh.search AND cp.sku = sh.sku
GROUP BY sh.search, sh.sku
