-- uses: events_fact
SELECT date_trunc('hour', event_time) AS window_start, event_name, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM events_fact
WHERE event_time IS NOT NULL
GROUP BY 1, 2
