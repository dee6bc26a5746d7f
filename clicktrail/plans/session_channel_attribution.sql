-- uses: sessions_fact
SELECT session_id, user_id, session_start_time, session_defined_channel_attribution AS channel
FROM sessions_fact
