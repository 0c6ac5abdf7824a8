WITH first_cases AS (
    SELECT c.*, t.taxonomy_id
    FROM clean_cases c
    LEFT JOIN dim_taxonomy t ON [c.level_1, c.level_2, c.level_3] IS NOT DISTINCT FROM [t.level_1, t.level_2, t.level_3]
    WHERE present(contact_id)
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY file_date, source_file, row_no, taxonomy_id) = 1
)
SELECT k.contact_id, k.channel, k.method, k.started_at, k.start_date, c.case_id, c.customer_id, c.level_1, c.level_2,
    c.level_3,
    c.nombre_aliado, c.metodo_de_aprobacion_de_validacion, c.codigo_de_validacion, c.taxonomy_id, n.solution
FROM latest_contacts k
LEFT JOIN first_cases c ON c.contact_id = k.contact_id
LEFT JOIN latest_comment n ON n.case_id = c.case_id
