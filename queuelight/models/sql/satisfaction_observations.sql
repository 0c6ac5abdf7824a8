-- What satisfaction_drivers is fitted on: its five terms and the outcome.
WITH answered AS (
    SELECT k.contact_id, k.method, k.talk_seconds, epoch(k.connected_at - k.queued_at) AS wait,
        as_score(s.satisfaction) AS satisfaction
    FROM harmonized_surveys s
    JOIN latest_contacts k ON k.contact_id = s.session_id
    WHERE present(s.session_id)
)
SELECT 1 AS intercept, ln(1 + wait) AS log_wait, ln(1 + talk_seconds) AS log_talk,
    CAST(method IS NOT DISTINCT FROM 'Transferir' AS INTEGER) AS transferred,
    CAST(EXISTS (FROM current_cases c WHERE c.contact_id = answered.contact_id AND c.resolved = 'Si') AS INTEGER)
        AS resolved,
    satisfaction
FROM answered
WHERE satisfaction IS NOT NULL AND wait >= 0 AND talk_seconds >= 0
