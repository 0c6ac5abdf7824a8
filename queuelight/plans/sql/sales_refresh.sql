SELECT 9 AS output_no, 'dim_taxonomy_history' AS output_name, count(*) AS row_count,
    CAST(NULL AS TIMESTAMP) AS latest_event, CAST(NULL AS BIGINT) AS effective_rows
FROM dim_taxonomy_history
UNION ALL SELECT 10, 'fact_sales_cases', count(*), max(opened_at), NULL FROM fact_sales_cases
UNION ALL SELECT 11, 'voucher_sales', count(*), max(sold_at),
    count(*) FILTER (verdict = 'Venta efectiva') FROM voucher_sales
UNION ALL SELECT 12, 'insurance_sales', count(*), max(sold_at),
    count(*) FILTER (verdict = 'Venta efectiva') FROM insurance_sales
UNION ALL SELECT 13, 'ecommerce_sales', count(*), max(sold_at),
    count(*) FILTER (verdict = 'Venta efectiva') FROM ecommerce_sales
UNION ALL SELECT 14, 'travel_sales', count(*), max(sold_at),
    count(*) FILTER (verdict = 'Venta efectiva') FROM travel_sales
