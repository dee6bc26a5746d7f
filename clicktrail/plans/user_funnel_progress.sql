-- uses: sessions_fact
SELECT user_id, count(*) AS sessions,
       count(*) FILTER (WHERE session_is_conversion = 1) AS converting_sessions,
       CAST(max(CASE WHEN funnel_position_3 > 0 THEN 3 WHEN funnel_position_2 > 0 THEN 2
                     WHEN funnel_position_1 > 0 THEN 1 ELSE 0 END) AS INTEGER) AS max_step
FROM sessions_fact
WHERE user_id IS NOT NULL
GROUP BY user_id
