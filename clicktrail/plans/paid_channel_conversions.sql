-- uses: paid_session_conversions
SELECT channel, count(*) AS paid_sessions,
       count(*) FILTER (WHERE conversions_14d > 0) AS sessions_with_conversion,
       CAST(sum(conversions_14d) AS BIGINT) AS conversions_14d
FROM paid_session_conversions
GROUP BY channel
