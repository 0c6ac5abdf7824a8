SELECT DISTINCT day_first_date(fecha) AS holiday
FROM lookup_lists
WHERE list_name = 'holidays' AND holiday IS NOT NULL
