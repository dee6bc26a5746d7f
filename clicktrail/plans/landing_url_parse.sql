-- Landing URL parts by pattern: host (lower case), path, query, fragment,
-- and the first value of each UTM parameter, percent- and plus-decoded.
WITH parts AS (
    SELECT session_id, landing_page,
           nullif(regexp_extract(landing_page, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '') AS authority,
           nullif(regexp_extract(landing_page, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '') AS path,
           CASE WHEN contains(regexp_extract(landing_page, '^[^#]*', 0), '?')
                THEN nullif(regexp_extract(landing_page, '^[^?#]*\?([^#]*)', 1), '') END AS query,
           CASE WHEN contains(landing_page, '#') THEN nullif(regexp_extract(landing_page, '#(.*)$', 1), '') END AS hash
    FROM sessions
), decoded AS (
    SELECT *,
           list_transform(['utm_source', 'utm_medium', 'utm_campaign', 'utm_term', 'utm_content'],
               lambda n: CASE WHEN regexp_matches(query, '(^|&)' || n || '=')
                         THEN url_decode(replace(regexp_extract(query, '(?:^|&)' || n || '=([^&]*)', 1), '+', ' ')) END
           ) AS utm
    FROM parts
)
SELECT session_id, landing_page,
       lower(regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', '')) AS domain,
       path, query, hash,
       utm[1] AS utm_source, utm[2] AS utm_medium, utm[3] AS utm_campaign, utm[4] AS utm_term, utm[5] AS utm_content
FROM decoded
