SELECT s.customer_id, s.sold_at, s.sale_date, s.points,
    as_cents(as_money(pagado_dinero)) AS cash_paid, as_cents(as_money(puntos_red_dinero)) AS points_worth, s.amount,
    s.source_file, s.file_date, s.row_no, d.* EXCLUDE (feed, source_file, row_no)
FROM newest_sales s
JOIN sale_case_details d USING (feed, source_file, row_no)
WHERE feed = 'insurance'
