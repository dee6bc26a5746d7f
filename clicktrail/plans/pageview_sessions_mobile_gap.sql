-- Pageview-sessions fact: latest copy per pageview, sessions split where the
-- whole-second gap to the user's previous pageview exceeds 300 seconds (mobile apps).
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY event_id
                   ORDER BY time DESC NULLS LAST, user_id NULLS LAST, session_id NULLS LAST,
                            domain NULLS LAST, path NULLS LAST, query NULLS LAST, hash NULLS LAST,
                            title NULLS LAST, previous_page NULLS LAST,
                            gtm_user_data_visitor_type NULLS LAST,
                            gtm_user_data_total_order_count NULLS LAST,
                            gtm_user_data_cltv NULLS LAST, gtm_user_data_is_new_user NULLS LAST,
                            gtm_cart_data_cart_value NULLS LAST) AS rn
        FROM pageviews)
    WHERE rn = 1
), epochs AS (
    SELECT *, CAST(floor(epoch_us(time) / 1000000.0) AS BIGINT) AS ep FROM dedup
), gaps AS (
    SELECT *, ep - lag(ep) OVER (PARTITION BY user_id ORDER BY time NULLS LAST, event_id NULLS LAST) AS gap
    FROM epochs
), indexed AS (
    SELECT *, sum(CASE WHEN gap > 300 THEN 1 ELSE 0 END) OVER (
               PARTITION BY user_id ORDER BY time NULLS LAST, event_id NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
    FROM gaps
), framed AS (
    SELECT *,
           row_number() OVER w AS seq,
           first_value(time) OVER wf AS s_time, last_value(time) OVER wf AS e_time,
           first_value(event_id) OVER wf AS f_id, last_value(event_id) OVER wf AS l_id,
           first_value(ep) OVER wf AS s_ep, last_value(ep) OVER wf AS e_ep
    FROM indexed
    WINDOW w AS (PARTITION BY user_id, idx ORDER BY time NULLS LAST, event_id NULLS LAST),
           wf AS (PARTITION BY user_id, idx ORDER BY time NULLS LAST, event_id NULLS LAST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT event_id AS pageview_id, user_id, session_id, time AS pageview_time,
       domain AS pageview_domain, path AS pageview_path, query AS pageview_query,
       hash AS pageview_hash, title AS pageview_title, previous_page AS pageview_previous_page,
       gtm_user_data_visitor_type, gtm_user_data_total_order_count, gtm_user_data_cltv,
       gtm_user_data_is_new_user, gtm_cart_data_cart_value,
       md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
           || CAST(idx AS VARCHAR)) AS pageview_session_id,
       CAST(idx AS BIGINT) AS pageview_session_index,
       CAST(seq AS BIGINT) AS pageview_session_sequence_number,
       s_time AS pageview_session_start_time, e_time AS pageview_session_end_time,
       f_id AS pageview_session_first_pageview_id, l_id AS pageview_session_last_pageview_id,
       s_ep AS pageview_session_start_epoch, e_ep AS pageview_session_end_epoch
FROM framed
