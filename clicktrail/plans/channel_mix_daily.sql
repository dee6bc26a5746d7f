-- uses: sessions_fact
SELECT CAST(session_start_time AS DATE) AS session_date,
       session_defined_channel_attribution AS channel,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE session_is_conversion = 1) AS converting_sessions
FROM sessions_fact
GROUP BY 1, 2
