SELECT date, search, count(*)::BIGINT AS visitors, sum(freq)::BIGINT AS freq, sum(clicks)::BIGINT AS clicks,
       sum(net_revenue) AS net_revenue, sum(bounce)::BIGINT AS bounce
FROM vdt GROUP BY date, search
