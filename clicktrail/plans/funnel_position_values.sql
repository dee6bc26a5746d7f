-- uses: events_fact
SELECT event_funnel_position, event_count,
       CAST(row_number() OVER (ORDER BY event_count DESC, event_funnel_position) AS INTEGER) AS rank
FROM (SELECT event_funnel_position, count(*) AS event_count FROM events_fact GROUP BY 1)
