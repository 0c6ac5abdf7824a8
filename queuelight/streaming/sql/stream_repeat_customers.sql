SELECT customer_id, CAST(local_time(opened_at) AS DATE) AS local_date, count(DISTINCT case_id) AS cases,
    count(DISTINCT [level_1, level_2, level_3]) AS reasons,
    first(channel ORDER BY opened_at, case_id, channel) AS first_channel,
    (first_channel = 'Voz' AND bool_or(channel = 'Chat')) OR (first_channel = 'Chat' AND bool_or(channel = 'Voz'))
        AS switched
FROM clean_cases
WHERE present(case_id) AND present(customer_id) AND opened_at IS NOT NULL
GROUP BY 1, 2
HAVING cases >= 2
