-- uses: pageview_sessions_fact
WITH views AS (
    SELECT DISTINCT pageview_session_id AS visit, pageview_path AS product
    FROM pageview_sessions_fact WHERE user_id IS NOT NULL AND starts_with(pageview_path, '/products/')
), visits AS (
    SELECT product, count(*) AS n FROM views GROUP BY 1
), pairs AS (
    SELECT a.product, b.product AS other_product, count(*) AS together
    FROM views a JOIN views b ON a.visit = b.visit AND a.product <> b.product GROUP BY 1, 2
), rated AS (
    SELECT p.*, together / (a.n + b.n - together) AS similarity
    FROM pairs p JOIN visits a ON a.product = p.product JOIN visits b ON b.product = p.other_product
)
SELECT product, row_number() OVER w AS rank, other_product, together, similarity
FROM rated
WINDOW w AS (PARTITION BY product ORDER BY similarity DESC, other_product)
QUALIFY row_number() OVER w <= 10
