SELECT month_of(start_date) AS start_month, count(*) AS row_count, count(DISTINCT case_id) AS cases,
    count(*) FILTER (closed_at IS NULL) AS open_rows, count(comment) AS commented_rows, max(opened_at) AS latest_opened
FROM fact_cases
GROUP BY ALL
