-- standalone
SELECT * FROM web_sessions
WHERE CASE WHEN regexp_matches(shard_name, '.*_([0-9]+)') THEN regexp_extract(shard_name, '.*_([0-9]+)', 1) END = '20260517'
