-- uses: events_fact
WITH e AS (
    SELECT user_id, event_id, event_time AS t, event_funnel_position AS k
    FROM events_fact WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_funnel_position > 0
), attempts AS (
    SELECT user_id, 1 AS steps, t AS started_at, t AS finished_at FROM e WHERE k = 1
    UNION ALL
    SELECT a.user_id, 2, a.t, b.t
    FROM e a JOIN e b ON a.user_id = b.user_id AND a.k = 1 AND b.k = 2 AND (b.t, b.event_id) > (a.t, a.event_id)
                     AND b.t <= a.t + INTERVAL 14 DAY
    UNION ALL
    SELECT a.user_id, 3, a.t, c.t
    FROM e a JOIN e c ON a.user_id = c.user_id AND a.k = 1 AND c.k = 3 AND c.t <= a.t + INTERVAL 14 DAY
    WHERE EXISTS (SELECT 1 FROM e b WHERE b.user_id = a.user_id AND b.k = 2
                  AND (b.t, b.event_id) > (a.t, a.event_id) AND (c.t, c.event_id) > (b.t, b.event_id))
)
SELECT user_id, CAST(steps AS INTEGER) AS steps, started_at, finished_at
FROM attempts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY steps DESC, finished_at, started_at DESC) = 1
