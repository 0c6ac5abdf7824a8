SELECT back_office, untouched_bucket, count(*) AS open_cases,
    count(*) FILTER (traffic_light = 'Verde') AS green,
    count(*) FILTER (traffic_light = 'Amarillo') AS yellow,
    count(*) FILTER (traffic_light = 'Rojo') AS red,
    count(*) FILTER (traffic_light = 'Negro') AS black,
    count(*) FILTER (traffic_light IS NULL) AS unrated,
    count(*) FILTER (due_bucket = 'Vencido') AS overdue, min(start_date) AS oldest_start
FROM judged_current_cases
JOIN case_untouched_age USING (source_file, row_no)
GROUP BY ALL
