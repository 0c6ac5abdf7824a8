WITH reasons AS (
    SELECT tidy(producto) AS level_1, tidy(tipo) AS level_2, tidy(subtipo) AS level_3,
        coalesce(tidy(pri), 'N/A') AS priority,
        CASE WHEN tidy(predefinido) ILIKE '%fcr si%' THEN 'SI' WHEN tidy(predefinido) ILIKE '%fcr no%' THEN 'NO'
            ELSE 'N/A' END AS fcr_marker,
        coalesce(as_whole(ans), 0) AS ans_days,
        coalesce(tidy(dia), 'Calendario') AS ans_day_type,
        coalesce(tidy(bo), 'N/A') AS back_office,
        tidy(sla) AS promise,
        (file_date, source_file, row_no) AS origin
    FROM taxonomy_cells
    WHERE folder = 'current'
)
SELECT row_number() OVER (ORDER BY origin) AS taxonomy_id, * EXCLUDE (promise, origin),
    coalesce(TRY_CAST(regexp_extract(lower(promise), '(\d+)\s*dia', 1) AS BIGINT), 0) AS sla_days,
    CASE WHEN promise ILIKE '%habil%' THEN 'Habiles' ELSE 'Calendario' END AS sla_day_type
FROM (SELECT * EXCLUDE (origin), min(origin) AS origin FROM reasons GROUP BY ALL)
