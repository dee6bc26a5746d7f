-- uses: sessions_fact
WITH m AS (
    SELECT * FROM utm_channel_mapping WHERE channel IS NOT NULL AND priority IS NOT NULL
), matched AS (
    SELECT s.session_id, m.channel, m.priority,
           row_number() OVER (PARTITION BY s.session_id ORDER BY m.priority, m.channel) AS rn
    FROM sessions_fact s JOIN m
      ON (m.attribution_utm_source IS NULL OR coalesce(contains(s.session_utm_source, m.attribution_utm_source), false))
     AND (m.attribution_utm_medium IS NULL OR coalesce(contains(s.session_utm_medium, m.attribution_utm_medium), false))
     AND (m.attribution_referrer IS NULL OR coalesce(contains(s.session_referrer, m.attribution_referrer), false))
     AND (m.attribution_landing_page_query IS NULL
          OR coalesce(contains(s.session_landing_page_query, m.attribution_landing_page_query), false))
)
SELECT s.session_id, coalesce(x.channel, s.session_defined_channel_attribution) AS channel,
       CAST(x.priority AS INTEGER) AS matched_priority
FROM sessions_fact s LEFT JOIN (SELECT * FROM matched WHERE rn = 1) x ON x.session_id = s.session_id
