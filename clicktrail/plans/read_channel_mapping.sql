SELECT attribution_utm_source, attribution_utm_medium, attribution_referrer,
       attribution_landing_page_query, channel, priority
FROM utm_channel_mapping
WHERE channel IS NOT NULL AND priority IS NOT NULL
