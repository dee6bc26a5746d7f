-- uses: events_fact, pageview_session_summary
SELECT e.event_id, e.user_id, e.event_time, e.event_name, s.pageview_session_id
FROM events_fact e
LEFT JOIN pageview_session_summary s
  ON s.user_id = e.user_id AND e.event_time BETWEEN s.session_start_time AND s.session_end_time
