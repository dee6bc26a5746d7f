WITH n AS (
    SELECT 'all_events' AS table_name, (SELECT max(time) FROM all_events) AS newest
    UNION ALL SELECT 'pageviews', (SELECT max(time) FROM pageviews)
    UNION ALL SELECT 'sessions', (SELECT max(time) FROM sessions)
    UNION ALL SELECT 'users', (SELECT max(last_modified) FROM users)
)
SELECT table_name, newest,
       CAST(floor((epoch_us(TIMESTAMP '2026-05-01 12:00:00') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN newest IS NULL OR TIMESTAMP '2026-05-01 12:00:00' - newest > INTERVAL 24 HOUR
            THEN 'warn' ELSE 'pass' END AS status
FROM n
