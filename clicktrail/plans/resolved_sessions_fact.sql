-- uses: identity_resolution
-- Sessions fact over sessions and events with resolved user ids.
WITH resolved_sessions AS (
    SELECT t.session_id, coalesce(r.canonical_user_id, t.user_id) AS user_id, t.time, t.library, t.platform, t.device_type, t.device, t.country, t.region, t.city, t.ip, t.referrer, t.landing_page, t.landing_page_query, t.landing_page_hash, t.browser, t.utm_source, t.utm_campaign, t.utm_medium, t.utm_term, t.utm_content
    FROM sessions t
    LEFT JOIN identity_resolution r ON r.user_id = t.user_id AND r.status = 'resolved'
),
resolved_all_events AS (
    SELECT t.event_id, coalesce(r.canonical_user_id, t.user_id) AS user_id, t.session_id, t.time, t.event_table_name
    FROM all_events t
    LEFT JOIN identity_resolution r ON r.user_id = t.user_id AND r.status = 'resolved'
),
ev_ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, event_id
               ORDER BY time DESC NULLS LAST, session_id ASC NULLS LAST,
                        event_table_name ASC NULLS LAST) AS rn
    FROM resolved_all_events
), ev AS (
    SELECT user_id, session_id,
           CASE event_table_name WHEN 'add_to_cart' THEN 1 WHEN 'checkout_step_viewed' THEN 2
                WHEN 'order_submitted' THEN 3 ELSE 0 END AS pos,
           event_table_name IN ('account_created', 'order_submitted') AS conv
    FROM ev_ranked WHERE rn = 1
), counts AS (
    SELECT user_id, session_id,
           CAST(sum(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_1,
           CAST(sum(CASE WHEN pos = 2 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_2,
           CAST(sum(CASE WHEN pos = 3 THEN 1 ELSE 0 END) AS BIGINT) AS funnel_position_3,
           CAST(sum(CASE WHEN conv THEN 1 ELSE 0 END) AS BIGINT) AS session_conversion_cnt
    FROM ev WHERE pos > 0 AND user_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_id, session_id
), s_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY session_id
                   ORDER BY time DESC NULLS LAST, user_id NULLS LAST, library NULLS LAST,
                            platform NULLS LAST, device_type NULLS LAST, device NULLS LAST,
                            country NULLS LAST, region NULLS LAST, city NULLS LAST, ip NULLS LAST,
                            referrer NULLS LAST, landing_page NULLS LAST,
                            landing_page_query NULLS LAST, landing_page_hash NULLS LAST,
                            browser NULLS LAST, utm_source NULLS LAST, utm_campaign NULLS LAST,
                            utm_medium NULLS LAST, utm_term NULLS LAST, utm_content NULLS LAST) AS rn
        FROM resolved_sessions)
    WHERE rn = 1
), s AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time NULLS LAST, session_id NULLS LAST) AS seq
    FROM s_dedup
)
SELECT s.session_id, s.user_id, CAST(s.seq AS BIGINT) AS session_sequence_num,
       s.time AS session_start_time,
       s.time - INTERVAL 14 DAY AS session_conversion_lookback_14d,
       s.time + INTERVAL 14 DAY AS session_conversion_lookforward_14d,
       country AS session_country, region AS session_region, city AS session_city,
       ip AS session_ip, referrer AS session_referrer, landing_page AS session_landing_page,
       landing_page_query AS session_landing_page_query,
       landing_page_hash AS session_landing_page_hash, browser AS session_browser,
       utm_source AS session_utm_source, utm_campaign AS session_utm_campaign,
       utm_medium AS session_utm_medium, utm_term AS session_utm_term,
       utm_content AS session_utm_content,
       c.funnel_position_1, c.funnel_position_2, c.funnel_position_3, c.session_conversion_cnt,
       CAST(CASE WHEN c.session_conversion_cnt > 0 THEN 1 ELSE 0 END AS INTEGER) AS session_is_conversion,
       CASE
           WHEN coalesce(contains(utm_medium, 'cpc'), false) AND coalesce(utm_source = 'facebook', false)
               THEN 'Facebook Paid'
           WHEN coalesce(contains(utm_source, 'bing'), false) AND coalesce(contains(utm_medium, 'cpc'), false)
               THEN 'Paid Bing Search'
           WHEN coalesce(contains(referrer, 'google'), false)
                AND (coalesce(contains(utm_medium, 'cpc'), false)
                     OR coalesce(contains(landing_page_query, 'gclid'), false))
               THEN 'Paid Google Search'
           WHEN referrer IS NULL THEN 'Direct'
           WHEN (contains(referrer, 'google') OR contains(referrer, 'bing') OR contains(referrer, 'yahoo')
                 OR contains(referrer, 'duckduck'))
                AND utm_medium IS NULL AND utm_source IS NULL
               THEN 'Organic Search'
           WHEN contains(referrer, 'shop.example.com') THEN 'shop.example.com'
           ELSE 'Unattributed'
       END AS session_defined_channel_attribution
FROM s
LEFT JOIN counts c ON s.user_id = c.user_id AND s.session_id = c.session_id
