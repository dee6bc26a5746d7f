-- uses: sessions_fact
SELECT session_sequence_num,
       count(*) AS sessions,
       count(*) FILTER (WHERE session_is_conversion = 1) AS converting_sessions,
       count(*) FILTER (WHERE session_is_conversion = 1) / count(*) AS conversion_rate
FROM sessions_fact
GROUP BY 1
