-- A row repeated within a file counts at its last position, and is cleaned under its first.
WITH copies AS (
    SELECT * EXCLUDE (row_no), min(row_no) AS row_no, max(row_no) AS last_row FROM crm_cases GROUP BY ALL
), states AS (
    SELECT j.* FROM judged_cases j
    JOIN copies USING (source_file, row_no)
    WHERE present(case_id)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY (j.file_date, j.source_file, last_row) DESC,
        taxonomy_id) = 1
)
SELECT level_1, channel, count(*) AS open_cases, count(*) FILTER (DATE '2024-04-10' - start_date > ans_days) AS overdue,
    min(opened_at) AS oldest_opened
FROM states
WHERE closed_at IS NULL
GROUP BY ALL
