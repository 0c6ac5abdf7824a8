WITH people AS (
    SELECT sheet_date,
        coalesce(plain(identificacion), '-') AS identificacion,
        coalesce(plain(id_workday), '-') AS id_workday,
        coalesce(plain(vista_360), '-') AS login,
        coalesce(plain(id_nice), '-') AS id_nice,
        coalesce(plain(nombre), '-') AS nombre,
        coalesce(plain(jefe_inmediato), '-') AS jefe_inmediato,
        coalesce(plain(lider), '-') AS lider,
        coalesce(plain(posicion), '-') AS posicion,
        coalesce(plain(servicio), '-') AS servicio,
        coalesce(plain(servicio_factura), '-') AS servicio_factura,
        coalesce(plain(unidad_de_negocio), '-') AS unidad_de_negocio,
        coalesce(plain(genero), '-') AS genero,
        coalesce(plain(condicion), '-') AS condicion,
        coalesce(plain(grupo_wave), '-') AS grupo_wave,
        coalesce(plain(site), '-') AS site,
        coalesce(plain(estado), '-') AS estado,
        coalesce(plain(hoja), '-') AS hoja,
        coalesce(plain(correo_corporativo), '-') AS correo_corporativo,
        day_first_date(fecha_de_nacimiento) AS fecha_de_nacimiento,
        day_first_date(fecha_de_contratacion) AS fecha_de_contratacion,
        day_first_date(fecha_inicio_servicio) AS fecha_inicio_servicio,
        (file_date, source_file, row_no) AS origin
    FROM roster
)
SELECT * EXCLUDE (origin) FROM people
WHERE estado IN ('ACTIVO', 'APOYO', 'MATERNA')
QUALIFY row_number() OVER (PARTITION BY sheet_date, identificacion, id_workday, login ORDER BY origin) = 1
