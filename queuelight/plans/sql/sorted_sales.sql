SELECT feed,
    row_number() OVER (PARTITION BY feed ORDER BY customer_id NULLS LAST, sold_at DESC NULLS LAST, source_file, row_no)
        AS place,
    customer_id, sold_at, amount, source_file, row_no
FROM clean_sales
