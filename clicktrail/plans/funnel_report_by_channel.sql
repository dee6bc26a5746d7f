-- uses: sessions_fact
WITH steps AS (
    SELECT * FROM (VALUES (1, 'add_to_cart'), (2, 'checkout_step_viewed'), (3, 'order_submitted')) AS t(step, step_name)
), channels AS (
    SELECT session_defined_channel_attribution AS channel, count(*) AS total
    FROM sessions_fact GROUP BY 1
), reached AS (
    SELECT c.channel, c.total, s.step, s.step_name,
           count(f.session_id) AS sessions_reached,
           count(DISTINCT f.user_id) AS users_reached
    FROM channels c CROSS JOIN steps s
    LEFT JOIN sessions_fact f
      ON f.session_defined_channel_attribution = c.channel
     AND ((s.step = 1 AND f.funnel_position_1 > 0) OR (s.step = 2 AND f.funnel_position_2 > 0)
          OR (s.step = 3 AND f.funnel_position_3 > 0))
    GROUP BY c.channel, c.total, s.step, s.step_name
)
SELECT channel, CAST(step AS INTEGER) AS step, step_name, sessions_reached, users_reached,
       CAST(sessions_reached AS DOUBLE) / nullif(coalesce(lag(sessions_reached) OVER (PARTITION BY channel ORDER BY step), total), 0)
           AS rate_from_previous
FROM reached
