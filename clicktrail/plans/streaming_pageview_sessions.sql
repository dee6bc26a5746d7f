-- uses: pageview_sessions_fact
SELECT * FROM pageview_sessions_fact
