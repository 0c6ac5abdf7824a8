SELECT * EXCLUDE (opened_at, closed_at, hours_since_close), count(case_row) OVER sale AS candidates
FROM attributed_sales
WINDOW sale AS (PARTITION BY feed, source_file, row_no)
QUALIFY row_number() OVER (
    sale ORDER BY CASE offer WHEN 'Si' THEN 1 WHEN 'No' THEN 2 ELSE 3 END, verdict <> 'Venta efectiva', opened_at DESC,
    case_file, case_row
) = 1
