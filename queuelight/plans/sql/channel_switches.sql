SELECT contact_id, customer_id, start_date, channel,
    first_value(channel IGNORE NULLS) OVER whole_day AS first_channel,
    CASE WHEN first_channel = 'Voz' AND bool_or(channel = 'Chat') OVER whole_day THEN 1 ELSE 0 END AS voice_to_chat,
    CASE WHEN first_channel = 'Chat' AND bool_or(channel = 'Voz') OVER whole_day THEN 1 ELSE 0 END AS chat_to_voice
FROM contact_first_case
WHERE coalesce(method, '') NOT IN ('Transferir', 'Saliente')
WINDOW whole_day AS (
    PARTITION BY customer_id, start_date ORDER BY started_at NULLS LAST, contact_id NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
