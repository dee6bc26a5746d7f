-- uses: events_fact, sessions_fact
WITH ev AS (
    SELECT * FROM events_fact
    WHERE event_time IS NOT NULL AND (user_id, session_id) IN (
        SELECT (user_id, session_id) FROM sessions_fact WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
), s1 AS (
    SELECT user_id, session_id, arg_min((event_time, event_id), (event_time, event_id)) AS at1
    FROM ev WHERE event_funnel_position = 1 GROUP BY 1, 2
), s2 AS (
    SELECT e.user_id, e.session_id, min((e.event_time, e.event_id)) AS at2
    FROM ev e JOIN s1 USING (user_id, session_id)
    WHERE e.event_funnel_position = 2 AND (e.event_time, e.event_id) > s1.at1 GROUP BY 1, 2
), s3 AS (
    SELECT e.user_id, e.session_id
    FROM ev e JOIN s2 USING (user_id, session_id)
    WHERE e.event_funnel_position = 3 AND (e.event_time, e.event_id) > s2.at2 GROUP BY 1, 2
), reached AS (
    SELECT 1 AS step, 'add_to_cart' AS step_name, count(*) AS sessions_reached, count(DISTINCT user_id) AS users_reached FROM s1
    UNION ALL SELECT 2, 'checkout_step_viewed', count(*), count(DISTINCT user_id) FROM s2
    UNION ALL SELECT 3, 'order_submitted', count(*), count(DISTINCT user_id) FROM s3
)
SELECT CAST(step AS INTEGER) AS step, step_name, sessions_reached, users_reached,
       CAST(sessions_reached AS DOUBLE) / nullif(coalesce(lag(sessions_reached) OVER (ORDER BY step),
                                                 (SELECT count(*) FROM sessions_fact)), 0) AS rate_from_previous
FROM reached
