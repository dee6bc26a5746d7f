-- uses: sessions_fact
SELECT c.session_id AS conversion_session_id, t.session_id AS touch_session_id, c.user_id,
       t.session_start_time AS touch_start_time, t.session_defined_channel_attribution AS touch_channel
FROM sessions_fact c
JOIN sessions_fact t
  ON t.user_id = c.user_id
 AND t.session_start_time BETWEEN c.session_conversion_lookback_14d AND c.session_start_time
WHERE c.session_is_conversion = 1 AND c.user_id IS NOT NULL AND c.session_start_time IS NOT NULL
