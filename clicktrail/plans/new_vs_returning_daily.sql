-- uses: sessions_fact
-- First visits, repeat visits and sessions without a user, per start date.
SELECT CAST(session_start_time AS DATE) AS session_date,
       CASE WHEN user_id IS NULL THEN 'anonymous'
            WHEN session_sequence_num = 1 THEN 'new'
            ELSE 'returning' END AS visitor_type,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE session_is_conversion = 1) AS converting_sessions,
       count(*) FILTER (WHERE session_is_conversion = 1) / count(*) AS conversion_rate
FROM sessions_fact
GROUP BY 1, 2
