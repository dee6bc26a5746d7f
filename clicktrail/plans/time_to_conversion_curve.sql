-- uses: sessions_fact
WITH s AS (
    SELECT * FROM sessions_fact WHERE user_id IS NOT NULL AND session_start_time IS NOT NULL
), users AS (
    SELECT user_id,
           arg_min(session_defined_channel_attribution, session_sequence_num) AS channel,
           min(session_start_time) AS first_start,
           min(session_start_time) FILTER (WHERE session_is_conversion = 1) AS converted_at
    FROM s GROUP BY user_id
), days AS (
    SELECT channel, converted_at IS NOT NULL AS converts,
           CAST(floor(date_diff('microsecond', first_start,
                coalesce(converted_at, (SELECT max(session_start_time) FROM s))) / 86400000000) AS BIGINT) AS day
    FROM users
), counted AS (
    SELECT d.channel, d.day,
           (SELECT count(*) FROM days r WHERE r.channel = d.channel AND r.day >= d.day) AS at_risk,
           count(*) FILTER (WHERE converts) AS converted,
           count(*) FILTER (WHERE NOT converts) AS still_open
    FROM days d GROUP BY d.channel, d.day
)
SELECT channel, day, at_risk, converted, still_open,
       (SELECT product(1 - e.converted / e.at_risk) FROM counted e
        WHERE e.channel = c.channel AND e.day <= c.day) AS not_converted
FROM counted c
