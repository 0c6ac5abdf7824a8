SELECT s.customer_id, s.sold_at, s.sale_date, s.supplier, s.order_id, s.points,
    s.source_file, s.file_date, s.row_no, d.* EXCLUDE (feed, source_file, row_no)
FROM newest_sales s
JOIN sale_case_details d USING (feed, source_file, row_no)
WHERE feed = 'vouchers'
