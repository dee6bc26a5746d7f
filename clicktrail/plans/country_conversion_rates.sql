-- uses: sessions_fact
SELECT session_country AS country, session_region AS region,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE session_is_conversion = 1) AS converting_sessions,
       count(*) FILTER (WHERE session_is_conversion = 1) / count(*) AS conversion_rate
FROM sessions_fact
GROUP BY 1, 2
