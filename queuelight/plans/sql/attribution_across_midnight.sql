WITH sales AS (
    SELECT feed, source_file, row_no, customer_id, amount,
        CASE WHEN regexp_matches(trimmed(time_text), '(Z|[+-]\d\d:\d\d)$') THEN local_time(sold_at) ELSE sold_at END
            AS sold_local
    FROM newest_sales
)
SELECT s.*, c.case_id, c.opened_at, CAST(floor(epoch(s.sold_local - c.opened_at)) AS BIGINT) AS seconds_after,
    c.start_date <> CAST(s.sold_local AS DATE) AS crosses_midnight
FROM sales s
LEFT JOIN clean_sales_cases c ON c.offer = 'Si' AND present(c.customer_id) AND c.customer_id = trimmed(s.customer_id)
    AND c.opened_at BETWEEN s.sold_local - INTERVAL 24 HOUR AND s.sold_local
QUALIFY row_number() OVER (
    PARTITION BY s.feed, s.source_file, s.row_no ORDER BY (c.opened_at, c.file_date, c.source_file, c.row_no) DESC
) = 1
