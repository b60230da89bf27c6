-- standalone
SELECT * FROM web_sessions
