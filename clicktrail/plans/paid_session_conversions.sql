-- uses: sessions_fact
SELECT p.session_id, p.user_id, p.session_defined_channel_attribution AS channel, p.session_start_time,
       (SELECT count(*) FROM sessions_fact c
        WHERE c.user_id = p.user_id AND c.session_is_conversion = 1
          AND c.session_start_time BETWEEN p.session_start_time AND p.session_conversion_lookforward_14d)
           AS conversions_14d
FROM sessions_fact p
WHERE p.session_defined_channel_attribution IN ('Facebook Paid', 'Paid Bing Search', 'Paid Google Search')
  AND p.user_id IS NOT NULL AND p.session_start_time IS NOT NULL
