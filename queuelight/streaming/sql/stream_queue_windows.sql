WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, started_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE])
        AS window_start
    FROM typed_contacts
    WHERE contact_id IS NOT NULL AND present(raw_queue) AND started_at IS NOT NULL
)
SELECT queue, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT contact_id) AS contacts,
    count(DISTINCT contact_id) FILTER (agent IS NOT NULL) AS answered
FROM placed
GROUP BY ALL
