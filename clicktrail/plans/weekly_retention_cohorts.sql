-- uses: sessions_fact
WITH s AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', session_start_time) AS DATE) AS wk
    FROM sessions_fact WHERE user_id IS NOT NULL AND session_start_time IS NOT NULL
), c AS (SELECT user_id, min(wk) AS cohort_week FROM s GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, s.wk) / 7 AS INTEGER) AS week_offset,
       any_value(sizes.cohort_users) AS cohort_users, count(DISTINCT s.user_id) AS users,
       count(DISTINCT s.user_id) / any_value(sizes.cohort_users) AS retention
FROM s JOIN c USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2
