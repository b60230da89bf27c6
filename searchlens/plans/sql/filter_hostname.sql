-- standalone
SELECT * FROM web_sessions
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(hits) AS h) WHERE regexp_matches(h.page.hostname, 'vendamais\.example'))
