WITH u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
t AS (
    SELECT 'all_events' AS table_name, user_id FROM all_events
    UNION ALL SELECT 'pageviews', user_id FROM pageviews
    UNION ALL SELECT 'sessions', user_id FROM sessions
)
SELECT table_name,
       count(DISTINCT t.user_id) FILTER (WHERE t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM u)) AS orphan_ids,
       count(*) FILTER (WHERE t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM u)) AS orphan_rows,
       count(*) FILTER (WHERE t.user_id IS NULL) AS null_user_rows
FROM t GROUP BY table_name
