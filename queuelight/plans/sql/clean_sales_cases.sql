SELECT plain(radicado) AS case_id, plain(producto) AS level_1, plain(tipo) AS level_2, plain(subtipo) AS level_3,
    coalesce(lower(plain(id_llamada_de_contacto)), '') AS contact_id,
    coalesce(plain(numero_documento_del_cliente), '') AS customer_id,
    coalesce(MAP {'Whatsapp': 'Chat', 'Chat': 'Chat', 'Pagina Web': 'Chat', 'Telefonico': 'Voz',
        'Correo Electronico': 'Correo'}
        [plain(canal_de_atencion)], 'Otros') AS channel,
    plain(se_resolvio_el_contacto) AS resolved, plain(ofrecimiento_efectivo) AS offer,
    local_time(mixed_time(fecha_de_inicio)) AS opened_at,
    local_time(mixed_time(fecha_fin)) AS closed_at,
    local_time(mixed_time(fecha_ultimo_cambio)) AS changed_at,
    CAST(opened_at AS DATE) AS start_date, CAST(closed_at AS DATE) AS end_date, month_of(opened_at) AS start_month,
    CASE offer WHEN 'Si' THEN 1 WHEN 'No' THEN 2 ELSE 99 END AS offer_priority,
    coalesce(as_number(en_dias), 0) AS en_dias,
    coalesce(as_number(sla_dias), 0) AS sla_dias,
    coalesce(as_number(valor_puntos), 0) AS valor_puntos,
    coalesce(as_number(valor_dinero), 0) AS valor_dinero,
    plain(motivo_no_fcr) AS motivo_no_fcr,
    plain(tipo_de_llamada) AS tipo_de_llamada,
    plain(skill) AS skill,
    plain(nombre_asesor) AS nombre_asesor,
    plain(nombre_aliado) AS nombre_aliado,
    plain(estado) AS estado,
    plain(tipo_pri) AS tipo_pri,
    plain(numero_cuenta) AS numero_cuenta,
    plain(es_cliente_app) AS es_cliente_app,
    plain(nombre_cliente) AS nombre_cliente,
    plain(nombre_de_agente_asignado_al_caso) AS nombre_de_agente_asignado_al_caso,
    plain(monto_minimo) AS monto_minimo,
    plain(estado_gestion) AS estado_gestion,
    plain(numero_pedido) AS numero_pedido,
    plain(devolucion) AS devolucion,
    plain(contacto_de_cliente) AS contacto_de_cliente,
    plain(no_ticket) AS no_ticket,
    plain(promesa_de_venta) AS promesa_de_venta,
    plain(motivo_no_aceptacion) AS motivo_no_aceptacion,
    plain(metodo_de_aprobacion_de_validacion) AS metodo_de_aprobacion_de_validacion,
    plain(codigo_de_validacion) AS codigo_de_validacion,
    source_file, file_date, row_no
FROM real_case_rows
