-- The case side of the four feed tables, keyed by the sale.
SELECT a.* EXCLUDE (customer_id, sold_at, amount), c.taxonomy_id, c.level_1, c.level_2, c.level_3, c.tipo_de_llamada,
    c.nombre_cliente, c.contacto_de_cliente, c.nombre_aliado, c.roster_id, c.nombre_asesor, c.login, c.end_date,
    c.start_month,
    c.offer_applies, c.valor_puntos, c.channel, c.queue, c.skill, c.skill_id, c.estado_gestion, c.numero_pedido
FROM attributed_sales a
LEFT JOIN fact_sales_cases c ON c.source_file = a.case_file AND c.row_no = a.case_row
