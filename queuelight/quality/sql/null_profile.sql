WITH cells AS (
    SELECT 'contacts' AS table_name, column_name, cell
    FROM contacts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_date, row_no))))
    UNION ALL
    SELECT 'crm_cases', column_name, cell
    FROM crm_cases UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_date, row_no))))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trimmed(cell) = '') AS blank_count, null_count / row_count AS null_share
FROM cells
GROUP BY table_name, column_name
