-- standalone
SELECT * FROM web_sessions
WHERE NOT regexp_matches(lower(geonetwork.networklocation), 'office|cloud host')
