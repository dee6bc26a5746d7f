-- uses: pageview_session_summary
SELECT CAST(session_start_time AS DATE) AS session_date, count(*) AS sessions,
       avg(duration_seconds) AS avg_duration_seconds, avg(pageviews) AS avg_pageviews,
       count(*) FILTER (WHERE pageviews = 1) AS single_page_sessions
FROM pageview_session_summary
GROUP BY 1
