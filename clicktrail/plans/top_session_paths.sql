-- uses: pageview_sessions_fact
-- The twenty most frequent sequences of the first three page paths of derived sessions.
WITH per_session AS (
    SELECT pageview_session_id,
           max(pageview_path) FILTER (WHERE pageview_session_sequence_number = 1) AS path_1,
           max(pageview_path) FILTER (WHERE pageview_session_sequence_number = 2) AS path_2,
           max(pageview_path) FILTER (WHERE pageview_session_sequence_number = 3) AS path_3,
           count(*) AS pages
    FROM pageview_sessions_fact
    WHERE pageview_session_sequence_number <= 3
    GROUP BY 1
), sequences AS (
    SELECT path_1, path_2, path_3, pages, count(*) AS sessions FROM per_session GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT row_number() OVER (ORDER BY sessions DESC, path_1 ASC NULLS FIRST, path_2 ASC NULLS FIRST,
                                       path_3 ASC NULLS FIRST, pages ASC) AS rank,
           path_1, path_2, path_3, pages, sessions
    FROM sequences
)
SELECT * FROM ranked WHERE rank <= 20
