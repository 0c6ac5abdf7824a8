WITH reasons AS (
    SELECT plain(producto) AS level_1, plain(tipo) AS level_2, plain(subtipo) AS level_3,
        coalesce(plain(pri), 'N/A') AS priority,
        plain(predefinido) AS fcr_text,
        coalesce(as_whole(ans), 0) AS ans_days,
        coalesce(plain(dia), 'Calendario') AS ans_day_type,
        plain(sla) AS sla_text,
        coalesce(plain(bo), 'N/A') AS back_office,
        coalesce(plain(aplica), 'No') AS offer_applies,
        CAST(try_strptime(regexp_extract(source_file, '\d\d_\d\d_\d{4}'), '%d_%m_%Y') AS DATE) AS version_date,
        source_file,
        {'file_date': file_date, 'source_file': source_file, 'row_no': row_no} AS origin
    FROM taxonomy_cells
    WHERE folder = 'history'
)
SELECT row_number() OVER (ORDER BY origin) AS taxonomy_id, * EXCLUDE (origin), origin.file_date
FROM (SELECT * EXCLUDE (origin), min(origin) AS origin FROM reasons GROUP BY ALL)
