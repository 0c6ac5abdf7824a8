WITH cleaned AS (
    SELECT id_skill AS forecast_id, titled(trimmed(servicio)) AS service, titled(trimmed(canal_habilitado)) AS channel,
        titled(trimmed(colas_que_contiene)) AS queue, titled(trimmed(nombre_perfil_enrutamiento)) AS routing_profile,
        titled(trimmed(servicio_fsct)) AS forecast_service, row_no
    FROM skills
)
SELECT row_number() OVER (ORDER BY forecast_id NULLS LAST, row_no) AS skill_id, * EXCLUDE (row_no)
FROM (SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM cleaned GROUP BY ALL)
