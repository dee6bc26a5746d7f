-- uses: events_fact
SELECT user_id, session_id,
       CAST(sum(CASE WHEN event_funnel_position = 1 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_1,
       CAST(sum(CASE WHEN event_funnel_position = 2 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_2,
       CAST(sum(CASE WHEN event_funnel_position = 3 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_3,
       CAST(sum(CASE WHEN event_is_conversion THEN 1 ELSE 0 END) AS BIGINT) AS session_conversion_cnt
FROM events_fact
WHERE event_funnel_position > 0
GROUP BY user_id, session_id
