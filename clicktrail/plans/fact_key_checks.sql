-- uses: events_fact, pageview_sessions_fact, sessions_fact
SELECT 'events_fact' AS fact_name, event_id AS key_value, count(*) AS row_count
FROM events_fact WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'pageview_sessions_fact', pageview_id, count(*) FROM pageview_sessions_fact
WHERE pageview_id IS NOT NULL GROUP BY pageview_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions_fact', session_id, count(*) FROM sessions_fact
WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
