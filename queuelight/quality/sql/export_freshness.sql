WITH stamped AS (
    SELECT 'contacts' AS table_name, source_file, file_date,
        day_first_time(marca_de_tiempo_de_inicio) AS event FROM contacts
    UNION ALL SELECT 'agent_intervals', source_file, file_date, wall_time(startinterval) FROM agent_intervals
    UNION ALL SELECT 'queue_intervals', source_file, file_date, wall_time(startinterval) FROM queue_intervals
)
SELECT table_name, source_file, count(*) AS row_count, max(file_date) AS saved_at, max(event) AS latest_event,
    max(date_diff('day', event, file_date)) AS max_delay_days,
    count(*) FILTER (date_diff('day', event, file_date) > 2) AS late_rows
FROM stamped
GROUP BY ALL
