SELECT DISTINCT feed, customer_id, sold_at, case_id, opened_at, hours_since_open
FROM attributed_sales
WHERE verdict = 'Venta efectiva'
