-- uses: sessions_fact
SELECT session_id, user_id, session_start_time, funnel_position_1 AS add_to_cart_events,
       funnel_position_2 AS checkout_views, session_defined_channel_attribution AS channel
FROM sessions_fact
WHERE funnel_position_1 > 0 AND funnel_position_3 = 0
