-- uses: pageview_sessions_fact
SELECT a.pageview_path AS from_path, b.pageview_path AS to_path, count(*) AS transitions,
       count(DISTINCT a.pageview_session_id) AS sessions
FROM pageview_sessions_fact a
JOIN pageview_sessions_fact b
  ON a.pageview_session_id = b.pageview_session_id
 AND b.pageview_session_sequence_number = a.pageview_session_sequence_number + 1
GROUP BY 1, 2
