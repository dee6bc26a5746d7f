SELECT 'user_migrations' AS table_name, 'to_user_id' AS column_name, to_user_id AS value, count(*) AS row_count
FROM user_migrations WHERE to_user_id IS NOT NULL GROUP BY to_user_id HAVING count(*) > 1
UNION ALL
SELECT 'users', 'user_id', user_id, count(*) FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions', 'session_id', session_id, count(*) FROM sessions WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'pageviews', 'event_id', event_id, count(*) FROM pageviews WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
