-- People last seen before 1 April 2026 under any of their ids, with the rows that each table loses.
WITH RECURSIVE ties AS (
    SELECT from_user_id AS a, to_user_id AS b FROM user_migrations
    UNION SELECT to_user_id, from_user_id FROM user_migrations
    UNION SELECT x.user_id, y.user_id FROM users x JOIN users y ON x.identity = y.identity AND x.identity <> ''
), found AS (
    SELECT user_id, "time" AS seen, 'event' AS kind FROM all_events
    UNION ALL SELECT user_id, "time", 'pageview' FROM pageviews
    UNION ALL SELECT user_id, "time", 'session' FROM sessions
    UNION ALL SELECT user_id, joindate, 'user' FROM users
    UNION ALL SELECT from_user_id, NULL, 'merge' FROM user_migrations
    UNION ALL SELECT to_user_id, NULL, 'merge' FROM user_migrations
), reach AS (
    SELECT DISTINCT user_id, user_id AS other FROM found WHERE user_id IS NOT NULL
    UNION SELECT r.user_id, t.b FROM reach r JOIN ties t ON t.a = r.other WHERE t.b IS NOT NULL
), person AS (
    SELECT user_id, min(other) AS person_id FROM reach GROUP BY 1
)
SELECT
    person_id,
    count(DISTINCT user_id) AS user_ids,
    max(seen) AS last_seen,
    count(*) FILTER (kind = 'event') AS events,
    count(*) FILTER (kind = 'pageview') AS pageviews,
    count(*) FILTER (kind = 'session') AS sessions,
    count(*) FILTER (kind = 'user') AS users_rows
FROM found JOIN person USING (user_id)
GROUP BY 1
HAVING max(seen) < TIMESTAMP '2026-04-01 00:00:00'
