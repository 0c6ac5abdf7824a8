SELECT tidy(radicado) AS case_id, tidy(producto) AS level_1, tidy(tipo) AS level_2, tidy(subtipo) AS level_3,
    lower(tidy(id_llamada_de_contacto)) AS contact_id, tidy(numero_documento_del_cliente) AS customer_id,
    coalesce(MAP {'Whatsapp': 'Chat', 'Chat': 'Chat', 'Pagina Web': 'Chat', 'Telefonico': 'Voz',
        'Correo Electronico': 'Correo'}
        [tidy(canal_de_atencion)], 'Otros') AS channel,
    tidy(se_resolvio_el_contacto) AS resolved, tidy(ofrecimiento_efectivo) AS offer,
    mixed_time(fecha_de_inicio) AS opened_at, mixed_time(fecha_fin) AS closed_at,
    mixed_time(fecha_ultimo_cambio) AS changed_at,
    CAST(opened_at AS DATE) AS start_date, CAST(closed_at AS DATE) AS end_date,
    coalesce(as_whole(en_dias), 0) AS en_dias,
    coalesce(as_whole(sla_dias), 0) AS sla_dias,
    coalesce(as_whole(valor_puntos), 0) AS valor_puntos,
    coalesce(as_whole(valor_dinero), 0) AS valor_dinero,
    tidy(motivo_no_fcr) AS motivo_no_fcr,
    tidy(tipo_de_llamada) AS tipo_de_llamada,
    tidy(skill) AS skill,
    tidy(nombre_asesor) AS nombre_asesor,
    tidy(nombre_aliado) AS nombre_aliado,
    tidy(estado) AS estado,
    tidy(tipo_pri) AS tipo_pri,
    tidy(numero_cuenta) AS numero_cuenta,
    tidy(es_cliente_app) AS es_cliente_app,
    tidy(nombre_cliente) AS nombre_cliente,
    tidy(nombre_de_agente_asignado_al_caso) AS nombre_de_agente_asignado_al_caso,
    tidy(monto_minimo) AS monto_minimo,
    tidy(estado_gestion) AS estado_gestion,
    tidy(numero_pedido) AS numero_pedido,
    tidy(devolucion) AS devolucion,
    tidy(contacto_de_cliente) AS contacto_de_cliente,
    tidy(no_ticket) AS no_ticket,
    tidy(promesa_de_venta) AS promesa_de_venta,
    tidy(motivo_no_aceptacion) AS motivo_no_aceptacion,
    tidy(metodo_de_aprobacion_de_validacion) AS metodo_de_aprobacion_de_validacion,
    tidy(codigo_de_validacion) AS codigo_de_validacion,
    source_file, file_date, row_no
FROM real_case_rows
