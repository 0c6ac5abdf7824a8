WITH people AS (
    SELECT coalesce(identificacion, '-') AS national_id, coalesce(id_workday, '-') AS hr_id,
        coalesce(id_nice, '-') AS scheduling_id,
        coalesce(nullif(tidy(nombre), ''), '-') AS agent_name,
        coalesce(nullif(tidy(jefe_inmediato), ''), '-') AS supervisor,
        coalesce(nullif(tidy(lider), ''), '-') AS leader,
        coalesce(nullif(tidy(posicion), ''), '-') AS job_title,
        coalesce(nullif(tidy(servicio), ''), '-') AS service,
        coalesce(nullif(tidy(estado), ''), '-') AS status,
        coalesce(nullif(tidy(grupo_wave), ''), '-') AS wave,
        day_first_date(fecha_inicio_servicio) AS service_start, day_first_date(fecha_retiro) AS left_on,
        coalesce(correo_corporativo, '-') AS corporate_email, coalesce(vista_360, '-') AS login,
        (file_date, source_file, row_no) AS origin
    FROM roster
    WHERE sheet_date = (SELECT max(sheet_date) FROM roster)
), kept AS (
    SELECT * FROM people
    WHERE NOT regexp_matches(lower(status), 'retiro|abandono') AND corporate_email <> '-'
    QUALIFY row_number() OVER (PARTITION BY corporate_email ORDER BY origin) = 1
)
SELECT row_number() OVER (ORDER BY origin) AS roster_id, * EXCLUDE (origin) FROM kept
