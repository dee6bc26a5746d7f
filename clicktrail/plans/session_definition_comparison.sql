-- uses: sessions_fact, pageview_sessions_fact
WITH c AS (
    SELECT user_id, count(*) AS client_sessions FROM sessions_fact WHERE user_id IS NOT NULL GROUP BY 1
), d AS (
    SELECT user_id, count(DISTINCT pageview_session_id) AS derived_sessions, count(*) AS pageviews
    FROM pageview_sessions_fact WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.user_id, d.user_id) AS user_id, coalesce(client_sessions, 0) AS client_sessions,
       coalesce(derived_sessions, 0) AS derived_sessions, coalesce(pageviews, 0) AS pageviews
FROM c FULL OUTER JOIN d ON c.user_id = d.user_id
