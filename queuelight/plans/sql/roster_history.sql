WITH ahead AS (
    SELECT * EXCLUDE (sheet_date),
        sheet_date + unnest(CASE dayname(sheet_date) WHEN 'Friday' THEN [0, 1, 2, 3] ELSE [0, 1] END) AS load_date,
        sheet_date
    FROM roster_snapshot
)
SELECT * FROM ahead
QUALIFY sheet_date = max(sheet_date) OVER (PARTITION BY identificacion, id_workday, login, load_date)
    AND hoja <> 'Bajas'
