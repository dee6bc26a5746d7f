-- uses: sessions_fact
WITH s AS (
    SELECT * FROM sessions_fact WHERE user_id IS NOT NULL AND session_start_time IS NOT NULL
), firsts AS (
    SELECT user_id, min(session_start_time) AS first_session_start FROM s GROUP BY user_id
), conv AS (
    SELECT user_id, session_start_time AS first_conversion_start, session_sequence_num AS conv_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_time, session_id) AS rn
          FROM s WHERE session_is_conversion = 1)
    WHERE rn = 1
)
SELECT f.user_id, f.first_session_start, c.first_conversion_start,
       (SELECT count(*) FROM s x WHERE x.user_id = f.user_id AND x.session_sequence_num < c.conv_seq) AS sessions_before,
       CAST(floor(date_diff('microsecond', f.first_session_start, c.first_conversion_start) / 86400000000.0) AS BIGINT)
           AS days_to_convert
FROM firsts f JOIN conv c ON f.user_id = c.user_id
