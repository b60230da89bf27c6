SELECT s.date, e.search, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE e.click = 0)::BIGINT AS no_click,
       (count(*) FILTER (WHERE e.click = 0))::DOUBLE / count(*) AS no_click_rate
FROM ent e JOIN s USING (sid)
GROUP BY s.date, e.search
