-- uses: pageview_sessions_fact
SELECT pageview_session_id, any_value(user_id) AS user_id,
       any_value(pageview_session_index) AS pageview_session_index,
       any_value(pageview_session_start_time) AS session_start_time,
       any_value(pageview_session_end_time) AS session_end_time,
       any_value(pageview_session_first_pageview_id) AS first_pageview_id,
       any_value(pageview_session_last_pageview_id) AS last_pageview_id,
       count(*) AS pageviews,
       any_value(pageview_session_end_epoch) - any_value(pageview_session_start_epoch) AS duration_seconds
FROM pageview_sessions_fact
GROUP BY pageview_session_id
