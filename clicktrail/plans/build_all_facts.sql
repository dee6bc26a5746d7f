-- uses: events_fact, pageview_sessions_fact, sessions_fact
SELECT 'events_fact' AS fact_name, count(*) AS rows, count(DISTINCT event_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT event_id FROM events_fact WHERE event_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
FROM events_fact
UNION ALL
SELECT 'pageview_sessions_fact', count(*), count(DISTINCT pageview_id),
       (SELECT count(*) FROM (SELECT pageview_id FROM pageview_sessions_fact WHERE pageview_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
FROM pageview_sessions_fact
UNION ALL
SELECT 'sessions_fact', count(*), count(DISTINCT session_id),
       (SELECT count(*) FROM (SELECT session_id FROM sessions_fact WHERE session_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
FROM sessions_fact
