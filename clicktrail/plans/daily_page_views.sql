-- uses: pageview_sessions_fact
SELECT CAST(pageview_time AS DATE) AS view_date, pageview_path AS path, count(*) AS pageviews,
       count(DISTINCT user_id) AS users, count(DISTINCT pageview_session_id) AS sessions
FROM pageview_sessions_fact
GROUP BY 1, 2
