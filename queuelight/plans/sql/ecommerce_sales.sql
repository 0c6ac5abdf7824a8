SELECT s.customer_id, s.sold_at, s.sale_date, order_code, order_sequence, client_name, client_last_name, sla_type,
    courrier,
    mixed_time(estimate_delivery_date) AS delivery_at, as_whole(quantity_sku) AS quantity_sku,
    as_cents(as_exact(total_value)) AS total_value,
    as_cents(as_exact(shipping_value)) AS shipping_value,
    as_cents(as_exact(sku_total_price)) AS sku_total_price,
    as_cents(as_exact(payment_value)) AS payment_value,
    s.amount, s.source_file, s.file_date, s.row_no, d.* EXCLUDE (feed, source_file, row_no)
FROM newest_sales s
JOIN sale_case_details d USING (feed, source_file, row_no)
WHERE feed = 'ecommerce'
