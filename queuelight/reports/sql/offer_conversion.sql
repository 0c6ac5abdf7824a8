WITH newest AS (
    SELECT *, tidy(level_1) AS product FROM clean_sales_cases
    WHERE present(case_id)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY (file_date, source_file, row_no) DESC) = 1
)
SELECT start_month, product, count(DISTINCT c.case_id) AS cases,
    count(DISTINCT c.case_id) FILTER (c.offer IN ('Si', 'No')) AS offered,
    count(DISTINCT c.case_id) FILTER (c.offer = 'Si') AS accepted,
    count(DISTINCT s.case_id) AS converted, count(s.case_id) AS effective_sales,
    CAST(coalesce(sum(s.amount), 0) AS DECIMAL(28, 2)) AS revenue, converted / nullif(accepted, 0) AS conversion_rate
FROM newest c
LEFT JOIN best_match_attribution s ON s.case_id = c.case_id AND s.verdict = 'Venta efectiva'
GROUP BY 1, 2
