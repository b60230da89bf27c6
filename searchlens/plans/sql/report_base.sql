-- The search report's rules stated flat, for DuckDB: hits are unnested and
-- the segment, phrase and marks come from window functions and joins, an
-- independent statement of what the array logic computes.  The composing
-- code puts a `src` CTE (the session rows to use) in front of this text.
s AS MATERIALIZED (
  SELECT row_number() OVER () AS sid, fullvisitorid, visitid, date, shard_name,
         totals.totalTransactionRevenue / 1e6 AS revenue, hits
  FROM src
),
h AS MATERIALIZED (
  SELECT sid, pos, x.hitNumber AS hn, x.page.pagePath AS pp,
         coalesce(x.eventInfo.eventCategory = 'search', false) AS is_search,
         x.eventInfo.eventLabel AS label, x.ecommerceAction.action_type AS act_type,
         x.product AS product
  FROM (SELECT sid, unnest(hits) AS x, generate_subscripts(hits, 1) AS pos FROM s)
),
seg AS (
  SELECT *,
         sum(CASE WHEN is_search THEN 1 ELSE 0 END) OVER (
           PARTITION BY sid ORDER BY hn ASC NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS segment,
         max(hn) OVER (PARTITION BY sid) AS last_hn
  FROM h
),
cf AS (
  SELECT *,
         first_value(CASE WHEN is_search THEN label END) OVER (
           PARTITION BY sid, segment ORDER BY hn ASC NULLS FIRST, is_search DESC, pos) AS phrase
  FROM seg
),
ann AS (
  SELECT *,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           translate(lower(phrase), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'),
           '[ \t\n\r\f]+', '-', 'g'), '&', '-e-', 'g'), '[^0-9A-Za-z_-]+', '', 'g'), '--+', '-', 'g'),
           '^-+|-+$', '', 'g') AS search,
         CASE WHEN phrase IS NULL THEN false ELSE
           list_bool_and(list_transform(string_split(phrase, ' '), lambda t:
             contains(pp, t) OR contains(lower(pp),
               translate(lower(t), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'))))
         END AS is_results,
         coalesce(list_bool_or(list_transform(product, lambda p: p.isClick)), false) AS has_click,
         coalesce(hn = last_hn, false) AS is_last
  FROM cf
),
marks AS (
  SELECT *,
         coalesce(is_results AND has_click, false) AS click_hit,
         CASE WHEN coalesce(is_results AND has_click, false) THEN product[1].productSku END AS sku_clicked,
         CASE WHEN coalesce(is_results AND is_last, false) THEN 1 END::BIGINT AS bounce
  FROM ann
),
ss AS (
  SELECT sid, search, 1::BIGINT AS freq,
         max(CASE WHEN sku_clicked IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS click,
         max(bounce)::BIGINT AS bounce
  FROM marks WHERE phrase IS NOT NULL GROUP BY sid, search
),
pl AS (
  SELECT sid,
         CASE WHEN length(p.productSku) - length(replace(p.productSku, '-', '')) IN (1, 3)
              THEN CASE WHEN regexp_matches(p.productSku, '(.*)-[0-9A-Z]+')
                        THEN regexp_extract(p.productSku, '(.*)-[0-9A-Z]+', 1) END
              ELSE p.productSku END AS sku,
         p.productQuantity * p.productPrice / 1e6 AS rev
  FROM (SELECT sid, unnest(product) AS p FROM h WHERE act_type = '6')
),
pb AS (SELECT sid, sku, sum(rev) AS revenue FROM pl GROUP BY sid, sku),
cs AS (
  SELECT DISTINCT sid, search, sku_clicked AS sku FROM marks
  WHERE phrase IS NOT NULL AND sku_clicked IS NOT NULL
),
cp AS (SELECT cs.sid, cs.search, pb.sku, pb.revenue FROM cs JOIN pb ON cs.sid = pb.sid AND cs.sku = pb.sku),
ar AS (SELECT sid, search, sum(revenue) AS net_revenue FROM cp GROUP BY sid, search),
ent AS (
  SELECT ss.sid, ss.search, ss.freq, ss.click, ar.net_revenue, ss.bounce
  FROM ss LEFT JOIN ar ON ss.sid = ar.sid AND ss.search = ar.search
),
vdr AS (SELECT fullvisitorid, date, sum(revenue) AS user_revenue FROM s GROUP BY fullvisitorid, date),
vdt AS (
  SELECT s.fullvisitorid, s.date, e.search, sum(e.freq)::BIGINT AS freq, sum(e.click)::BIGINT AS clicks,
         sum(e.net_revenue) AS net_revenue, sum(e.bounce)::BIGINT AS bounce
  FROM ent e JOIN s USING (sid) GROUP BY s.fullvisitorid, s.date, e.search
),
vdk AS (
  SELECT s.fullvisitorid, s.date, bool_or(e.freq > 0) AS searched, bool_or(e.net_revenue > 0) AS net_flag,
         sum(e.net_revenue) AS net_rvn,
         sum(CASE WHEN e.freq > 0 AND e.net_revenue > 0 THEN e.click END)::BIGINT AS net_clicks
  FROM ent e JOIN s USING (sid) GROUP BY s.fullvisitorid, s.date
),
vds AS (
  SELECT fullvisitorid, date,
         list(struct_pack(search := search, freq := freq, clicks := clicks, net_revenue := net_revenue,
                          bounce := bounce) ORDER BY search) AS search_data
  FROM vdt GROUP BY fullvisitorid, date
),
report AS (
  SELECT r.fullvisitorid, r.date, r.user_revenue,
         coalesce(d.search_data,
           []::STRUCT(search VARCHAR, freq BIGINT, clicks BIGINT, net_revenue DOUBLE, bounce BIGINT)[]) AS search_data,
         (CASE WHEN k.searched THEN 1 END)::BIGINT AS search_flg,
         (CASE WHEN k.net_flag THEN 1 END)::BIGINT AS net_search_flg,
         CASE WHEN k.searched THEN r.user_revenue END AS search_rvn,
         k.net_rvn AS net_search_rvn,
         (CASE WHEN r.user_revenue > 0 THEN 1 END)::BIGINT AS u_conversion,
         (CASE WHEN k.searched AND r.user_revenue > 0 THEN 1 END)::BIGINT AS u_search_conversion,
         k.net_clicks AS net_clicks
  FROM vdr r
  LEFT JOIN vdk k ON r.fullvisitorid = k.fullvisitorid AND r.date = k.date
  LEFT JOIN vds d ON r.fullvisitorid = d.fullvisitorid AND r.date = d.date
)
