WITH enriched AS (
    SELECT k.*, x.marca_temporal_programada, x.id_de_flujo_del_primer_contacto, x.id_de_contacto_inicial,
        x.id_de_contacto_siguiente, x.numero_de_esperas, x.numero_de_telefono_del_sistema, x.motivo_de_la_desconexion,
        x.subtipo_de_canal, x.direccion_de_contacto, x.asunto_del_correo_electronico,
        x.direccion_de_correo_electronico_del_sistema, x.direccion_de_correo_electronico_del_cliente,
        c.customer_id, c.level_1, c.level_2, c.level_3, c.taxonomy_id, c.nombre_aliado, c.solution,
        c.metodo_de_aprobacion_de_validacion, c.codigo_de_validacion, s.skill_id, r.roster_id,
        c.customer_id || k.start_date AS day_key, day_key || c.taxonomy_id AS reason_key,
        coalesce(k.method, '') NOT IN ('Transferir', 'Saliente') AS eligible
    FROM latest_contacts k
    JOIN contacts x ON x.source_file = k.source_file AND x.row_no = k.row_no
    JOIN contact_first_case c ON c.contact_id IS NOT DISTINCT FROM k.contact_id
    LEFT JOIN dim_skills s ON s.channel = k.channel AND s.queue = k.queue AND present(s.channel) AND present(s.queue)
    LEFT JOIN dim_roster r ON r.login = k.agent AND present(r.login)
)
SELECT * EXCLUDE (eligible),
    CASE WHEN eligible THEN row_number() OVER same_day END AS day_position,
    CASE WHEN eligible THEN count(contact_id) OVER same_day END AS day_contacts,
    CAST(day_position > 1 AS INTEGER) AS is_repeat,
    CASE WHEN eligible THEN row_number() OVER same_reason END AS reason_position,
    CASE WHEN eligible THEN count(contact_id) OVER same_reason END AS reason_contacts,
    CAST(reason_position > 1 AS INTEGER) AS is_recontact,
    CASE WHEN NOT eligible THEN NULL
        WHEN first_value(channel IGNORE NULLS) OVER same_day = 'Voz' AND bool_or(channel = 'Chat') OVER same_day THEN 1
        ELSE 0 END AS voice_to_chat,
    CASE WHEN NOT eligible THEN NULL
        WHEN first_value(channel IGNORE NULLS) OVER same_day = 'Chat' AND bool_or(channel = 'Voz') OVER same_day THEN 1
        ELSE 0 END AS chat_to_voice
FROM enriched
WINDOW same_day AS (
    PARTITION BY eligible, customer_id, start_date ORDER BY started_at, contact_id, skill_id, roster_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
), same_reason AS (
    PARTITION BY eligible, customer_id, start_date, taxonomy_id ORDER BY started_at, contact_id, skill_id, roster_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
