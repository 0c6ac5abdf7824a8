WITH calls AS (
    SELECT DISTINCT trimmed(phone) AS phone, contact_id, started_at
    FROM typed_contacts
    WHERE present(phone) AND contact_id IS NOT NULL AND started_at IS NOT NULL
), marked AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY phone ORDER BY started_at) + INTERVAL 30 MINUTE AS begins
        FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY phone ORDER BY started_at) AS burst FROM marked
)
SELECT phone, min(started_at) AS session_start, max(started_at) AS session_end, count(*) AS contacts
FROM numbered
GROUP BY phone, burst
