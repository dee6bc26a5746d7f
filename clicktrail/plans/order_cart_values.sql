-- uses: events_fact, pageview_sessions_fact, sessions_fact
-- Each submitted order with the cart value last seen before it in its session, and the session's channel.
WITH carts AS (
    SELECT e.event_id, e.user_id, arg_max(p.gtm_cart_data_cart_value, (p.pageview_time, p.pageview_id)) AS cart_value
    FROM events_fact e
    JOIN pageview_sessions_fact p
        ON p.user_id = e.user_id AND p.session_id = e.session_id AND p.pageview_time <= e.event_time
    WHERE e.event_name = 'order_submitted' AND p.gtm_cart_data_cart_value IS NOT NULL
    GROUP BY 1, 2
)
SELECT e.event_id, e.user_id, e.session_id, e.event_time, c.cart_value,
       s.session_defined_channel_attribution AS channel
FROM events_fact e
LEFT JOIN carts c ON c.event_id = e.event_id AND c.user_id = e.user_id
LEFT JOIN sessions_fact s ON s.user_id = e.user_id AND s.session_id = e.session_id
WHERE e.event_name = 'order_submitted'
