-- uses: events_fact
WITH RECURSIVE log AS (
    SELECT from_user_id AS id, time AS since, min(to_user_id) AS target
    FROM user_migration_log WHERE time IS NOT NULL AND from_user_id <> to_user_id GROUP BY 1, 2
), pointers AS (
    SELECT id, target, since, coalesce(lead(since) OVER (PARTITION BY id ORDER BY since), TIMESTAMP '9999-01-01') AS until
    FROM log
), asked AS (
    SELECT DISTINCT user_id, event_time AS t FROM events_fact WHERE event_time IS NOT NULL AND user_id IN (SELECT id FROM log)
    UNION SELECT DISTINCT id, TIMESTAMP '9998-01-01' FROM log
), walk AS (
    SELECT user_id, t, user_id AS reached, [user_id] AS seen, false AS circles FROM asked
    UNION ALL
    SELECT w.user_id, w.t, p.target, list_append(w.seen, p.target), list_contains(w.seen, p.target)
    FROM walk w JOIN pointers p ON p.id = w.reached AND w.t >= p.since AND w.t < p.until
    WHERE NOT w.circles
), found AS (
    SELECT user_id, t, CASE WHEN bool_or(circles) THEN user_id ELSE arg_max(reached, len(seen)) END AS person
    FROM walk GROUP BY user_id, t
)
SELECT e.event_id, e.user_id, e.event_time,
       CASE WHEN e.event_time IS NOT NULL THEN coalesce(a.person, e.user_id) END AS person_then,
       coalesce(b.person, e.user_id) AS person_now
FROM events_fact e
LEFT JOIN found a ON a.user_id = e.user_id AND a.t = e.event_time
LEFT JOIN found b ON b.user_id = e.user_id AND b.t = TIMESTAMP '9998-01-01'
