-- SQL functions of the search report, for SQL over session tables.
-- Statements are separated by a line holding only ';'.  The thirty folded
-- letters and the slug rules are those of searchlens.functions.text.  A SQL
-- function cannot be applied to a lambda variable, so bodies that work
-- inside lambdas spell folding and slugs out in place.

CREATE OR REPLACE TEMPORARY FUNCTION remove_accents(phrase STRING) RETURNS STRING
RETURN translate(phrase, 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn')
;
CREATE OR REPLACE TEMPORARY FUNCTION slugify(phrase STRING) RETURNS STRING
RETURN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  remove_accents(lower(phrase)),
  r'[ \t\n\r\f]+', '-'), '&', '-e-'), r'[^0-9A-Za-z_-]+', ''), '--+', '-'), '^-+|-+$', '')
;
CREATE OR REPLACE TEMPORARY FUNCTION is_search_url(phrase STRING, url STRING) RETURNS BOOLEAN
RETURN forall(split(phrase, ' '), t -> contains(url, t) OR contains(lower(url),
  translate(lower(t), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn')))
;
CREATE OR REPLACE TEMPORARY FUNCTION config_sku(sku STRING) RETURNS STRING
RETURN CASE WHEN length(sku) - length(translate(sku, '-', '')) IN (1, 3)
            THEN CASE WHEN sku RLIKE '(.*)-[0-9A-Z]+' THEN regexp_extract(sku, '(.*)-[0-9A-Z]+', 1) END
            ELSE sku END
;
CREATE OR REPLACE TEMPORARY FUNCTION shard_day(shard STRING) RETURNS STRING
RETURN CASE WHEN shard RLIKE '.*_([0-9]+)' THEN regexp_extract(shard, '.*_([0-9]+)', 1) END
;
CREATE OR REPLACE TEMPORARY FUNCTION attribute_revenue(
  skus ARRAY<STRING>, purchases ARRAY<STRUCT<sku: STRING, revenue: DOUBLE>>) RETURNS DOUBLE
RETURN aggregate(filter(purchases, p -> array_contains(skus, p.sku)), CAST(NULL AS DOUBLE),
                 (acc, p) -> coalesce(acc + p.revenue, acc, p.revenue))
;
CREATE OR REPLACE TEMPORARY FUNCTION buildFinalResult(
  hits ARRAY<STRUCT<search: STRING, freq: BIGINT, click: BIGINT, net_revenue: DOUBLE, bounce: BIGINT>>, rvn DOUBLE)
  RETURNS STRUCT<search_data: ARRAY<STRUCT<search: STRING, freq: BIGINT, clicks: BIGINT, net_revenue: DOUBLE, bounce: BIGINT>>,
                 search_flg: BIGINT, net_search_flg: BIGINT, search_rvn: DOUBLE, net_search_rvn: DOUBLE,
                 u_conversion: BIGINT, u_search_conversion: BIGINT, net_clicks: BIGINT>
RETURN transform(array(sort_array(coalesce(hits, array()))), a -> named_struct(
  -- a is sorted, so the entries of a term are next to each other: gs says where each term starts
  'search_data', transform(array(filter(
      transform(a, (x, j) -> named_struct('search', x.search, 'j', j,
                                          'first', j = 0 OR NOT (x.search <=> get(a, j - 1).search))), x -> x.first)),
    gs -> transform(gs, (g, n) -> transform(array(slice(a, g.j + 1, coalesce(get(gs, n + 1).j, size(a)) - g.j)),
      m -> named_struct(
        'search', g.search,
        'freq', aggregate(m, CAST(NULL AS BIGINT), (acc, x) -> coalesce(acc + x.freq, acc, x.freq)),
        'clicks', aggregate(m, CAST(NULL AS BIGINT), (acc, x) -> coalesce(acc + x.click, acc, x.click)),
        'net_revenue', aggregate(m, CAST(NULL AS DOUBLE), (acc, x) -> coalesce(acc + x.net_revenue, acc, x.net_revenue)),
        'bounce', aggregate(m, CAST(NULL AS BIGINT), (acc, x) -> coalesce(acc + x.bounce, acc, x.bounce))))[0]))[0],
  'search_flg', CASE WHEN exists(a, x -> x.freq > 0) THEN 1L END,
  'net_search_flg', CASE WHEN exists(a, x -> x.net_revenue > 0) THEN 1L END,
  'search_rvn', CASE WHEN exists(a, x -> x.freq > 0) THEN rvn END,
  'net_search_rvn', aggregate(a, CAST(NULL AS DOUBLE), (acc, x) -> coalesce(acc + x.net_revenue, acc, x.net_revenue)),
  'u_conversion', CASE WHEN rvn > 0 THEN 1L END,
  'u_search_conversion', CASE WHEN rvn > 0 AND exists(a, x -> x.freq > 0) THEN 1L END,
  'net_clicks', aggregate(filter(a, x -> x.freq > 0 AND x.net_revenue > 0), CAST(NULL AS BIGINT),
                          (acc, x) -> coalesce(acc + x.click, acc, x.click))))[0]
;
CREATE OR REPLACE TEMPORARY FUNCTION session_search_entries(hits ARRAY<STRUCT<
    hitNumber: BIGINT, page: STRUCT<pagePath: STRING, hostname: STRING>,
    ecommerceAction: STRUCT<action_type: STRING>,
    eventInfo: STRUCT<eventCategory: STRING, eventAction: STRING, eventLabel: STRING>,
    product: ARRAY<STRUCT<productSku: STRING, isClick: BOOLEAN, productQuantity: BIGINT, productPrice: DOUBLE>>>>)
  RETURNS ARRAY<STRUCT<search: STRING, freq: BIGINT, click: BIGINT, net_revenue: DOUBLE, bounce: BIGINT>>
RETURN transform(array(
  -- hv: each hit with its array position; label only on search hits
  transform(coalesce(hits, array()), (h, i) -> named_struct(
    'pos', i, 'hn', h.hitNumber, 'pp', h.page.pagePath,
    'is_search', coalesce(h.eventInfo.eventCategory = 'search', false),
    'label', CASE WHEN h.eventInfo.eventCategory = 'search' THEN h.eventInfo.eventLabel END,
    'act_type', h.ecommerceAction.action_type, 'product', h.product))
), hv -> transform(array(
  -- ops: the first search of each distinct hit number, in hit order
  transform(array(sort_array(transform(filter(hv, x -> x.is_search),
                                       x -> named_struct('hn', x.hn, 'pos', x.pos, 'label', x.label)))),
    s -> transform(array(
      filter(transform(s, (x, j) -> named_struct('hn', x.hn, 'label', x.label, 'j', j,
                                                 'first', j = 0 OR NOT (x.hn <=> get(s, j - 1).hn))),
             x -> x.first)),
      o -> transform(o, (x, k) -> named_struct(
        'hn', x.hn, 'label', x.label,
        'slug', regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                  translate(lower(x.label), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'),
                  r'[ \t\n\r\f]+', '-'), '&', '-e-'), r'[^0-9A-Za-z_-]+', ''), '--+', '-'), '^-+|-+$', ''),
        'tokens', transform(split(x.label, ' '), t -> named_struct('raw', t, 'folded',
                    translate(lower(t), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'))),
        'cum', CAST(coalesce(get(o, k + 1).j, size(s)) AS BIGINT))))[0])[0]
), ops -> transform(array(named_struct(
  -- ann: marks of each hit, found by ranking hits among the openers
  'ann', transform(array(array_max(transform(hv, x -> x.hn))), last_hn ->
    transform(
      transform(
        transform(filter(transform(sort_array(concat(
                    transform(ops, x -> named_struct('hn', x.hn, 'kind', 0, 'pos', -1)),
                    transform(hv, x -> named_struct('hn', x.hn, 'kind', 1, 'pos', x.pos)))),
                    (x, m) -> named_struct('kind', x.kind, 'pos', x.pos, 'm', m)),
                  x -> x.kind = 1),
                  (x, j) -> named_struct('h', get(hv, x.pos), 'op', get(ops, x.m - j - 1))),
        v -> named_struct(
          'search', v.op.slug, 'phrase', v.op.label, 'product', v.h.product,
          'has_click', coalesce(exists(v.h.product, p -> p.isClick), false),
          'is_last', coalesce(v.h.hn = last_hn, false),
          'pp', v.h.pp, 'tokens', v.op.tokens)),
      a -> transform(array(named_struct('a', a, 'res',
             CASE WHEN (a.has_click OR a.is_last) AND a.phrase IS NOT NULL
                  THEN transform(array(named_struct('u', a.pp, 'lu', lower(a.pp))),
                         p -> forall(a.tokens, t -> contains(p.u, t.raw) OR contains(p.lu, t.folded)))[0] END)),
             w -> named_struct(
               'search', w.a.search,
               'sku', CASE WHEN coalesce(w.res AND w.a.has_click, false) THEN get(w.a.product, 0).productSku END,
               'bounce', CASE WHEN coalesce(w.res AND w.a.is_last, false) THEN CAST(1 AS BIGINT) END))[0]))[0],
  -- purch: purchased revenue per configurable SKU
  'purch', transform(array(sort_array(transform(
             flatten(transform(filter(hv, x -> x.act_type = '6' AND x.product IS NOT NULL), x -> x.product)),
             p -> named_struct(
               'sku', CASE WHEN length(p.productSku) - length(translate(p.productSku, '-', '')) IN (1, 3)
                           THEN CASE WHEN p.productSku RLIKE '(.*)-[0-9A-Z]+'
                                     THEN regexp_extract(p.productSku, '(.*)-[0-9A-Z]+', 1) END
                           ELSE p.productSku END,
               'revenue', p.productQuantity * p.productPrice / 1000000D)))),
    g -> transform(array(filter(transform(g, (x, j) -> named_struct('k', x.sku, 'j', j,
                                            'first', j = 0 OR NOT (x.sku <=> get(g, j - 1).sku))), x -> x.first)),
      gs -> transform(gs, (x, n) -> named_struct('sku', x.k,
        'revenue', aggregate(slice(g, x.j + 1, coalesce(get(gs, n + 1).j, size(g)) - x.j), CAST(NULL AS DOUBLE),
                             (acc, y) -> coalesce(acc + y.revenue, acc, y.revenue)))))[0])[0])),
  -- entries: one per distinct slug, grouped by sorting the term and click marks
  v -> transform(array(sort_array(concat(
         transform(filter(ops, x -> x.label IS NOT NULL),
                   x -> named_struct('search', x.slug, 'sku', CAST(NULL AS STRING), 'bounce', CAST(NULL AS BIGINT))),
         filter(v.ann, x -> x.search IS NOT NULL AND (x.sku IS NOT NULL OR x.bounce IS NOT NULL))))),
    m -> transform(array(filter(transform(m, (x, j) -> named_struct('k', x.search, 'j', j,
                                           'first', j = 0 OR NOT (x.search <=> get(m, j - 1).search))), x -> x.first)),
      gs -> transform(gs, (x, n) -> transform(array(slice(m, x.j + 1, coalesce(get(gs, n + 1).j, size(m)) - x.j)),
        grp -> transform(array(array_distinct(filter(transform(grp, y -> y.sku), y -> y IS NOT NULL))),
          ks -> named_struct(
            'search', x.k,
            'freq', CAST(1 AS BIGINT),
            'click', CAST(CASE WHEN size(ks) > 0 THEN 1 ELSE 0 END AS BIGINT),
            'net_revenue', aggregate(filter(v.purch, p -> array_contains(ks, p.sku)), CAST(NULL AS DOUBLE),
                                     (acc, p) -> coalesce(acc + p.revenue, acc, p.revenue)),
            'bounce', CAST(CASE WHEN exists(grp, y -> y.bounce = 1) THEN 1 END AS BIGINT)))[0])[0]))[0])[0]
)[0])[0])[0]
