-- Each case with each entry of its reason, and every measure that follows from the two.
WITH targeted AS (
    SELECT c.*, t.* EXCLUDE (level_1, level_2, level_3, priority),
        CASE WHEN start_date IS NOT NULL THEN (
            SELECT count(*)
            FROM unnest(generate_series(start_date + 1, coalesce(end_date, DATE '2024-04-10'),
                INTERVAL 1 DAY)) AS days(day)
            WHERE isodow(day) <= 5 AND CAST(day AS DATE) NOT IN (SELECT holiday FROM holidays)
        ) END AS business_days,
        DATE '2024-04-10' - start_date AS calendar_days
    FROM clean_cases c
    LEFT JOIN dim_taxonomy t ON [c.level_1, c.level_2, c.level_3] IS NOT DISTINCT FROM [t.level_1, t.level_2, t.level_3]
), measured AS (
    SELECT * EXCLUDE (business_days, calendar_days),
        CAST(channel IN ('Chat', 'Voz')
            AND coalesce(level_2, '') IN ('Aclaracion', 'Peticiones', 'Quejas', 'Reclamos', 'Registro', 'Seguridad')
            AND lower(level_3) IS DISTINCT FROM 'seguimiento y/o solucion de pqr'
            AND lower(tipo_de_llamada) IS DISTINCT FROM 'contacto salida'
            AND lower(coalesce(motivo_no_fcr, '')) NOT IN (
                'cliente no continua en la interaccion/chat', 'se contacta tercero', 'fuera de horario')
            AND lower(coalesce(skill, '')) NOT IN (
                'buzon_tienda_online', 'buzon_clientes', 'buzon_empresas', 'buzon_tienda_aliados',
                'buzon_proteccion_de_datos',
                'personas_back office_outbound', 'empresas_back office_outbound', 'personas_tentativa_de_fraude',
                'empresas_tentativa_de_fraude', 'monitoreo_voz_outbound', 'monitoreo_digital_outbound',
                'monitoreo_digital _outbound', 'negocios_comprobante', 'personas_voz_outbound personas',
                'empresas_voz_outbound empresas') AS INTEGER) AS fcr_eligible,
        CASE ans_day_type WHEN 'Habiles' THEN business_days ELSE greatest(en_dias, 0) END AS ans_elapsed,
        CASE sla_day_type WHEN 'Habiles' THEN business_days ELSE greatest(en_dias, 0) END AS sla_elapsed,
        CASE WHEN closed_at IS NULL THEN CASE ans_day_type WHEN 'Habiles' THEN business_days ELSE calendar_days END END
            AS days_open,
        CASE WHEN closed_at IS NULL THEN ans_days - calendar_days END AS days_left
    FROM targeted
)
SELECT *,
    CAST(fcr_eligible = 1 AND taxonomy_id IS NOT NULL AND resolved IS DISTINCT FROM fcr_marker AS INTEGER)
        AS fcr_misclassified,
    CAST(fcr_eligible = 1 AND taxonomy_id IS NOT NULL AND upper(resolved) IS DISTINCT FROM fcr_marker AS INTEGER)
        AS fcr_disagrees,
    CASE WHEN closed_at IS NULL OR ans_elapsed IS NULL THEN NULL WHEN ans_elapsed <= ans_days THEN 'Cumple'
        ELSE 'No Cumple' END AS ans_verdict,
    CASE WHEN closed_at IS NULL OR sla_elapsed IS NULL THEN NULL WHEN sla_elapsed <= sla_days THEN 'Cumple'
        ELSE 'No Cumple' END AS sla_verdict,
    CASE WHEN coalesce(days_open / nullif(ans_days, 0), 0) <= 0 THEN NULL
        WHEN days_open / ans_days <= 0.5 THEN 'Verde'
        WHEN days_open / ans_days <= 0.75 THEN 'Amarillo'
        WHEN days_open / ans_days <= 1 THEN 'Rojo'
        ELSE 'Negro' END AS traffic_light,
    CASE WHEN closed_at IS NOT NULL THEN NULL
        WHEN days_left < 0 THEN 'Vencido' WHEN days_left <= 1 THEN '0 - 1 Día' WHEN days_left <= 3 THEN '2 - 3 Días'
        WHEN days_left <= 5 THEN '4 - 5 Días' WHEN days_left <= 7 THEN '6 - 7 Días'
            WHEN days_left <= 9 THEN '8 - 9 Días'
        ELSE '>=10 Días' END AS due_bucket
FROM measured
