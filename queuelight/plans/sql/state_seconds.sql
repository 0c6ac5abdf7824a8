-- One row per kept agent interval and state, before any lookup.
WITH newest AS (
    SELECT * EXCLUDE (agent_answer_rate, online_time, nonproductive_time, occupancy, average_agent_api_connecting_time,
        average_agent_callback_connecting_time, average_agent_incoming_connecting_time,
        average_agent_outbound_connecting_time)
    FROM agent_intervals
    QUALIFY row_number() OVER (PARTITION BY agent, startinterval,
        endinterval ORDER BY (file_date, source_file, row_no) DESC) = 1
)
SELECT lower(agent) AS agent, CAST(wall_time(startinterval) AS DATE) AS work_date,
    strftime(wall_time(startinterval), '%H:%M:%S') AS start_time, replace(measure, '_', ' ') AS state, seconds,
    CASE WHEN start_time BETWEEN '08:00:00' AND '20:00:00' AND work_date NOT IN (SELECT holiday FROM holidays)
        THEN 'SI' ELSE 'NO' END AS billable,
    source_file, file_date, row_no
FROM newest UNPIVOT (seconds FOR measure IN (COLUMNS(* EXCLUDE (agent, startinterval, endinterval, source_file,
    file_date, row_no))))
WHERE NOT isnan(seconds)
