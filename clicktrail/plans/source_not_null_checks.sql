SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM (
SELECT 'user_migrations' AS table_name, 'from_user_id' AS column_name,
       (SELECT count(*) FROM user_migrations WHERE from_user_id IS NULL) AS null_rows
UNION ALL SELECT 'user_migrations', 'to_user_id', (SELECT count(*) FROM user_migrations WHERE to_user_id IS NULL)
UNION ALL SELECT 'users', 'user_id', (SELECT count(*) FROM users WHERE user_id IS NULL)
UNION ALL SELECT 'sessions', 'session_id', (SELECT count(*) FROM sessions WHERE session_id IS NULL)
UNION ALL SELECT 'pageviews', 'event_id', (SELECT count(*) FROM pageviews WHERE event_id IS NULL)
)
