SELECT feed, customer_id, sold_at, sale_date, amount, points, source_file, file_date, row_no FROM newest_sales
