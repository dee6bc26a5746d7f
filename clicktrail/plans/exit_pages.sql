-- uses: pageview_sessions_fact
SELECT pageview_path AS path, count(*) AS pageviews,
       count(*) FILTER (WHERE pageview_id = pageview_session_last_pageview_id) AS exits,
       count(*) FILTER (WHERE pageview_id = pageview_session_last_pageview_id) / count(*) AS exit_rate
FROM pageview_sessions_fact
GROUP BY 1
