-- Each sale with its exported columns and the values that all feeds share.
WITH newest AS (
    SELECT *,
        CASE feed WHEN 'vouchers' THEN order_date WHEN 'insurance' THEN fecha_homologada
            WHEN 'ecommerce' THEN creation_date ELSE fecha || ' ' || hora END AS time_text,
        CASE feed WHEN 'insurance' THEN as_money(pagado_dinero) + as_money(puntos_red_dinero)
            WHEN 'ecommerce' THEN as_exact(shipping_value) + as_exact(sku_total_price)
            WHEN 'travel' THEN as_exact(total_dinero) END AS exact_amount
    FROM sale_feeds
    WHERE feed IN ('vouchers', 'insurance', 'ecommerce', 'travel')
    QUALIFY row_number() OVER (
        PARTITION BY feed, CASE feed
            WHEN 'vouchers' THEN [supplier, order_id, order_date, numero_documento]
            WHEN 'insurance' THEN [fecha_homologada, nro_documento, puntos_redimidos, pagado_dinero, puntos_red_dinero]
            WHEN 'ecommerce' THEN [order_code, order_sequence, creation_date, client_document, client_name,
                client_last_name,
                quantity_sku, total_value, shipping_value, sku_total_price, sla_type, courrier, estimate_delivery_date,
                payment_value]
            ELSE [fecha, hora, agencia, estado, servicios, tipo, total_dinero, numero_de_documento_del_titular] END
        ORDER BY (file_date, source_file, row_no) DESC
    ) = 1
)
SELECT *,
    CASE feed WHEN 'vouchers' THEN coalesce(trimmed(numero_documento), '') WHEN 'insurance' THEN nro_documento
        WHEN 'ecommerce' THEN client_document ELSE numero_de_documento_del_titular END AS customer_id,
    mixed_time(time_text) AS sold_at, CAST(sold_at AS DATE) AS sale_date, as_cents(exact_amount) AS amount,
    as_whole(CASE feed WHEN 'vouchers' THEN puntos WHEN 'insurance' THEN puntos_redimidos END) AS points
FROM newest
