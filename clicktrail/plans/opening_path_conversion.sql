-- uses: pageview_sessions_fact, sessions_fact
-- Conversion of client sessions by the first three pages of the derived session they opened in.
WITH opened AS (
    SELECT user_id, session_id, pageview_session_id
    FROM pageview_sessions_fact
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY pageview_time NULLS LAST, pageview_id) = 1
)
SELECT p1.pageview_path AS path_1, p2.pageview_path AS path_2, p3.pageview_path AS path_3,
       count(*) AS sessions,
       count(*) FILTER (WHERE s.session_is_conversion = 1) AS converting_sessions,
       count(*) FILTER (WHERE s.session_is_conversion = 1) / count(*) AS conversion_rate
FROM sessions_fact s
LEFT JOIN opened o ON o.user_id = s.user_id AND o.session_id = s.session_id
LEFT JOIN pageview_sessions_fact p1
    ON p1.pageview_session_id = o.pageview_session_id AND p1.pageview_session_sequence_number = 1
LEFT JOIN pageview_sessions_fact p2
    ON p2.pageview_session_id = o.pageview_session_id AND p2.pageview_session_sequence_number = 2
LEFT JOIN pageview_sessions_fact p3
    ON p3.pageview_session_id = o.pageview_session_id AND p3.pageview_session_sequence_number = 3
GROUP BY 1, 2, 3
