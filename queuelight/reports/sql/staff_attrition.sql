WITH employed AS (
    SELECT sheet_date,
        [coalesce(plain(identificacion), '-'), coalesce(plain(id_workday), '-'), coalesce(plain(vista_360), '-')] AS person,
        first(coalesce(plain(servicio), '-') ORDER BY file_date, source_file, row_no) AS posting
    FROM roster
    WHERE sheet_date IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) FILTER (regexp_matches(lower(plain(estado)), 'retiro|abandono') OR plain(hoja) = 'Bajas') = 0
), days AS (
    SELECT person, month_of(sheet_date) AS work_month, tidy(posting) AS service,
        sheet_date = min(sheet_date) OVER own AND sheet_date > (SELECT min(sheet_date) FROM roster) AS joins,
        sheet_date = max(sheet_date) OVER own AND sheet_date < (SELECT max(sheet_date) FROM roster) AS leaves
    FROM employed
    WINDOW own AS (PARTITION BY person)
)
SELECT work_month, service, count(DISTINCT person) AS headcount, count(*) FILTER (joins) AS joiners,
    count(*) FILTER (leaves) AS leavers, leavers / headcount AS attrition_rate
FROM days
GROUP BY 1, 2
