-- uses: pageview_sessions_fact
WITH s AS (
    SELECT pageview_session_id,
           max(CASE WHEN pageview_session_sequence_number = 1 THEN pageview_path END) AS landing_path,
           count(*) AS n
    FROM pageview_sessions_fact GROUP BY 1
)
SELECT landing_path, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
       count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate, avg(n) AS avg_pageviews
FROM s GROUP BY landing_path
