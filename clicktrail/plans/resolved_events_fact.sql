-- uses: identity_resolution
-- Events fact over user ids rewritten to their resolved identity.
WITH resolved_all_events AS (
    SELECT t.event_id, coalesce(r.canonical_user_id, t.user_id) AS user_id, t.session_id, t.time, t.event_table_name
    FROM all_events t
    LEFT JOIN identity_resolution r ON r.user_id = t.user_id AND r.status = 'resolved'
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY user_id, event_id
               ORDER BY time DESC NULLS LAST, session_id ASC NULLS LAST,
                        event_table_name ASC NULLS LAST) AS rn
    FROM resolved_all_events
)
SELECT event_id,
       user_id,
       session_id,
       event_table_name AS event_name,
       time AS event_time,
       CAST(row_number() OVER (
           PARTITION BY user_id, session_id
           ORDER BY time ASC NULLS LAST, event_id ASC NULLS LAST) AS BIGINT) AS event_session_sequence,
       CAST(CASE event_table_name
                WHEN 'add_to_cart' THEN 1
                WHEN 'checkout_step_viewed' THEN 2
                WHEN 'order_submitted' THEN 3
                ELSE 0 END AS INTEGER) AS event_funnel_position,
       event_table_name IN ('account_created', 'order_submitted') AS event_is_conversion
FROM ranked
WHERE rn = 1
