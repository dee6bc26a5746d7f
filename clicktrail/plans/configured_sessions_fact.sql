-- uses: sessions_fact, events_fact
-- Sessions with counts for a funnel from product page to order, where adding to the cart converts too.
WITH counts AS (
    SELECT user_id, session_id,
           count(*) FILTER (WHERE event_name = 'view_product') AS funnel_position_1,
           count(*) FILTER (WHERE event_name = 'add_to_cart') AS funnel_position_2,
           count(*) FILTER (WHERE event_name = 'checkout_step_viewed') AS funnel_position_3,
           count(*) FILTER (WHERE event_name = 'order_submitted') AS funnel_position_4,
           count(*) FILTER (WHERE event_name IN ('add_to_cart', 'order_submitted')) AS session_conversion_cnt
    FROM events_fact
    WHERE event_name IN ('view_product', 'add_to_cart', 'checkout_step_viewed', 'order_submitted')
    GROUP BY 1, 2
)
SELECT s.session_id, s.user_id, s.session_start_time,
       c.funnel_position_1, c.funnel_position_2, c.funnel_position_3, c.funnel_position_4, c.session_conversion_cnt,
       CAST(coalesce(c.session_conversion_cnt, 0) > 0 AS INTEGER) AS session_is_conversion
FROM sessions_fact s
LEFT JOIN counts c ON c.user_id = s.user_id AND c.session_id = s.session_id
