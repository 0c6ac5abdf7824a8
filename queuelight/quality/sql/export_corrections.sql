SELECT id_de_contacto AS contact_id, source_file, row_no, lag(source_file) OVER versions AS previous_file, column_name,
    lag(new_value) OVER versions AS old_value, new_value,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change
FROM contacts UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (id_de_contacto, source_file, file_date, row_no)))
)
WHERE id_de_contacto IS NOT NULL
WINDOW versions AS (PARTITION BY id_de_contacto, column_name ORDER BY file_date, source_file, row_no)
QUALIFY previous_file IS NOT NULL AND old_value IS DISTINCT FROM new_value
