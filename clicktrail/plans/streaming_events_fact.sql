-- uses: events_fact
SELECT * FROM events_fact
