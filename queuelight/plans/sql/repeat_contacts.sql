SELECT contact_id, customer_id, start_date, taxonomy_id,
    row_number() OVER (same_day ORDER BY started_at NULLS LAST, contact_id NULLS LAST) AS day_position,
    count(contact_id) OVER same_day AS day_contacts,
    CAST(day_position > 1 AS INTEGER) AS is_repeat,
    row_number() OVER (same_reason ORDER BY started_at NULLS LAST, contact_id NULLS LAST) AS reason_position,
    count(contact_id) OVER same_reason AS reason_contacts,
    CAST(reason_position > 1 AS INTEGER) AS is_recontact
FROM contact_first_case
WHERE coalesce(method, '') NOT IN ('Transferir', 'Saliente')
WINDOW same_day AS (PARTITION BY customer_id, start_date),
    same_reason AS (PARTITION BY customer_id, start_date, taxonomy_id)
