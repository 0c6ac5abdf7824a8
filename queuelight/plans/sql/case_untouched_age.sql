SELECT source_file, row_no, case_id,
    coalesce(CAST(commented_at AS DATE), start_date) AS touched_on,
    DATE '2024-04-10' - touched_on AS days_untouched,
    CASE WHEN days_untouched <= 1 THEN '0 - 1 Día' WHEN days_untouched <= 3 THEN '2 - 3 Días'
        WHEN days_untouched <= 5 THEN '4 - 5 Días' WHEN days_untouched <= 7 THEN '6 - 7 Días'
        WHEN days_untouched <= 10 THEN '8 - 10 Días' WHEN days_untouched <= 15 THEN '11 - 15 Días'
        ELSE '>15 Días' END AS untouched_bucket
FROM clean_cases
LEFT JOIN latest_comment USING (case_id)
WHERE closed_at IS NULL
