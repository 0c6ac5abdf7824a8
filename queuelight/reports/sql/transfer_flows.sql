WITH volumes AS (
    SELECT queue, count(*) AS from_contacts FROM latest_contacts GROUP BY ALL
), linked AS (
    SELECT *, present(previous_id) AND previous_id IS DISTINCT FROM contact_id AS has_predecessor FROM latest_contacts
)
SELECT a.queue AS from_queue, b.queue AS to_queue, count(*) AS transfers, from_contacts,
    count(*) / from_contacts AS transfer_rate
FROM linked b
LEFT JOIN latest_contacts a ON a.contact_id = CASE WHEN b.has_predecessor THEN b.previous_id END
LEFT JOIN volumes v ON v.queue = a.queue
WHERE b.has_predecessor OR tidy(b.method) = 'Transferir'
GROUP BY a.queue, b.queue, from_contacts
