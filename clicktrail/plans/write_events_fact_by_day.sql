-- uses: events_fact
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS rows, min(event_time) AS min_event_time,
       max(event_time) AS max_event_time
FROM events_fact
GROUP BY 1
