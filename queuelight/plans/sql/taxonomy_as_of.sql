WITH versioned AS (
    SELECT *, (SELECT max(version_date) FROM dim_taxonomy_history WHERE version_date <= start_date) AS version_date
    FROM clean_sales_cases
)
SELECT c.source_file, c.row_no, c.case_id, c.start_date, c.version_date, t.taxonomy_id, t.ans_days, t.back_office,
    t.offer_applies
FROM versioned c
LEFT JOIN dim_taxonomy_history t ON t.version_date = c.version_date
    AND [lower(c.level_1), lower(c.level_2), lower(c.level_3)]
        IS NOT DISTINCT FROM [lower(t.level_1), lower(t.level_2), lower(t.level_3)]
QUALIFY row_number() OVER (PARTITION BY c.source_file, c.row_no ORDER BY t.taxonomy_id DESC) = 1
