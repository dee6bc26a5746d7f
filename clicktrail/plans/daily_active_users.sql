-- uses: events_fact, resolved_events_fact
WITH raw AS (
    SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS users_raw, count(*) AS events
    FROM events_fact WHERE event_time IS NOT NULL GROUP BY 1
), res AS (
    SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS users_resolved
    FROM resolved_events_fact WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT raw.event_date, raw.users_raw, coalesce(res.users_resolved, 0) AS users_resolved, raw.events
FROM raw LEFT JOIN res ON res.event_date = raw.event_date
