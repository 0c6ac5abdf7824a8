WITH times AS (
    SELECT 'contacts' AS source, marca_de_tiempo_de_inicio AS raw, day_first_time(raw) AS parsed FROM contacts
    UNION ALL SELECT 'crm_cases', fecha_de_inicio AS raw, local_time(mixed_time(raw)) FROM crm_cases
    UNION ALL SELECT 'case_comments', fecha_comentario AS raw, mixed_time(raw) FROM case_comments
    UNION ALL SELECT 'agent_intervals', startinterval AS raw, wall_time(raw) FROM agent_intervals
    UNION ALL SELECT feed, order_date AS raw, mixed_time(raw) FROM sale_feeds WHERE feed = 'vouchers'
    UNION ALL SELECT feed, fecha_homologada AS raw, mixed_time(raw) FROM sale_feeds WHERE feed = 'insurance'
    UNION ALL SELECT feed, creation_date AS raw, mixed_time(raw) FROM sale_feeds WHERE feed = 'ecommerce'
    UNION ALL SELECT feed, fecha || ' ' || hora AS raw, mixed_time(raw) FROM sale_feeds WHERE feed = 'travel'
)
SELECT s.source, count(t.source) - count(raw) AS null_rows, count(raw) - count(parsed) AS unreadable_rows,
    count(parsed) AS parsed_rows, min(parsed) AS earliest, max(parsed) AS latest,
    count(DISTINCT date_trunc('hour', parsed)) AS distinct_hours
FROM unnest(['contacts', 'crm_cases', 'case_comments', 'agent_intervals', 'vouchers', 'insurance', 'ecommerce',
    'travel']) s(source)
LEFT JOIN times t ON t.source = s.source
GROUP BY ALL
