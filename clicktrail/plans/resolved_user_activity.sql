-- uses: identity_resolution, resolved_events_fact
WITH merged AS (
    SELECT coalesce(r.canonical_user_id, a.user_id) AS user_id, count(DISTINCT a.user_id) AS merged_ids
    FROM (SELECT DISTINCT user_id FROM all_events WHERE user_id IS NOT NULL) a
    LEFT JOIN identity_resolution r ON r.user_id = a.user_id AND r.status = 'resolved'
    GROUP BY 1
)
SELECT e.user_id, count(*) AS events, count(DISTINCT e.session_id) AS sessions,
       min(e.event_time) AS first_event_time, max(e.event_time) AS last_event_time,
       coalesce(any_value(m.merged_ids), 0) AS merged_ids
FROM resolved_events_fact e LEFT JOIN merged m ON m.user_id = e.user_id
WHERE e.user_id IS NOT NULL
GROUP BY e.user_id
