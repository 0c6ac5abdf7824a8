WITH case_days AS (
    SELECT level_1, start_date, CASE WHEN end_date < start_date THEN start_date ELSE end_date END AS closes_on,
        CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-04-10', INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM current_cases
    WHERE start_date IS NOT NULL
)
SELECT level_1, report_date, count(*) FILTER (start_date = report_date) AS opened,
    count(*) FILTER (closes_on = report_date) AS closed,
    count(*) FILTER (start_date <= report_date AND (closes_on IS NULL OR closes_on > report_date)) AS backlog
FROM case_days
GROUP BY ALL
