SELECT s.feed, s.source_file, s.row_no, s.customer_id, s.sold_at, s.amount,
    c.source_file AS case_file, c.row_no AS case_row, c.case_id, c.opened_at, c.closed_at, c.offer,
    as_hours(s.sold_at - c.opened_at) AS hours_since_open, as_hours(s.sold_at - c.closed_at) AS hours_since_close,
    CASE WHEN c.offer = 'Si' AND (hours_since_open BETWEEN 0 AND 24 OR hours_since_close BETWEEN 0 AND 24)
        THEN 'Venta efectiva' ELSE 'Venta no efectiva' END AS verdict
FROM clean_sales s
LEFT JOIN clean_sales_cases c ON c.customer_id = s.customer_id AND c.start_date = s.sale_date AND present(c.customer_id)
