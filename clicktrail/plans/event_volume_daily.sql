-- uses: events_fact
SELECT CAST(event_time AS DATE) AS event_date, event_name, count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND session_id IS NOT NULL
                           THEN CAST(user_id AS VARCHAR) || ':' || CAST(session_id AS VARCHAR) END) AS sessions
FROM events_fact
GROUP BY 1, 2
