-- uses: sessions_fact, touches_before_conversion
WITH t AS (
    SELECT tb.*, c.session_start_time AS conv_start
    FROM touches_before_conversion tb JOIN sessions_fact c ON c.session_id = tb.conversion_session_id
)
SELECT conversion_session_id, user_id, count(*) AS touches,
       arg_min(touch_channel, (touch_start_time, touch_session_id)) AS first_touch_channel,
       arg_max(touch_channel, (touch_start_time, touch_session_id))
           FILTER (WHERE (touch_start_time, touch_session_id) < (conv_start, conversion_session_id))
           AS last_prior_touch_channel
FROM t
GROUP BY conversion_session_id, user_id
