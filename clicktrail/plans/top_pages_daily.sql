-- uses: daily_page_views
SELECT view_date, rank, path, pageviews FROM (
    SELECT view_date, path, pageviews,
           CAST(row_number() OVER (PARTITION BY view_date ORDER BY pageviews DESC, path ASC NULLS LAST) AS INTEGER) AS rank
    FROM daily_page_views WHERE view_date IS NOT NULL)
WHERE rank <= 10
