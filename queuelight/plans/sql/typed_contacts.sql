SELECT id_de_contacto AS contact_id, agente AS agent, metodo_de_iniciacion AS method,
    numero_de_telefono_del_cliente AS phone, id_del_contacto_anterior AS previous_id, canal AS raw_channel,
    cola AS raw_queue,
    tidy(canal) AS channel, tidy(cola) AS queue, tidy(perfil_de_enrutamiento) AS routing_profile,
    day_first_time(marca_de_tiempo_de_inicio) AS started_at,
    day_first_time(marca_de_tiempo_en_cola) AS queued_at,
    day_first_time(marca_de_tiempo_de_conexion_a_agente) AS connected_at,
    day_first_time(marca_de_tiempo_de_desconexion) AS ended_at,
    day_first_time(marca_de_tiempo_de_inicio_de_acw) AS wrap_started_at,
    day_first_time(marca_de_tiempo_de_fin_de_acw) AS wrap_ended_at,
    CAST(started_at AS DATE) AS start_date, CAST(ended_at AS DATE) AS end_date,
    as_number(duracion_del_contacto) AS duration_seconds,
    as_number(duracion_de_la_interaccion_del_agente) AS talk_seconds,
    source_file, file_date, row_no
FROM contacts
