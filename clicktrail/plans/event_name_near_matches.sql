-- uses: events_fact
SELECT event_name, lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g')) AS matches, count(*) AS events
FROM events_fact
WHERE event_name IS NOT NULL
  AND event_name NOT IN ('add_to_cart', 'checkout_step_viewed', 'order_submitted', 'account_created')
  AND lower(regexp_replace(event_name, '^\s+|\s+$', '', 'g'))
      IN ('add_to_cart', 'checkout_step_viewed', 'order_submitted', 'account_created')
GROUP BY event_name
