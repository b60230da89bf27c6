-- standalone
SELECT * FROM web_sessions WHERE shard_name NOT LIKE '%\_intraday\_%' ESCAPE '\'
UNION ALL
SELECT * FROM web_sessions WHERE shard_name LIKE '%\_intraday\_%' ESCAPE '\'
