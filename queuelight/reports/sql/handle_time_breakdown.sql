WITH spans AS (
    SELECT start_date AS work_date, channel, queue, epoch(connected_at - queued_at) AS waited, talk_seconds AS talked,
        epoch(wrap_ended_at - wrap_started_at) AS wrapped
    FROM latest_contacts
    WHERE present(agent) AND start_date IS NOT NULL
)
SELECT work_date, channel, queue, count(*) AS answered, avg(waited) FILTER (waited >= 0) AS mean_wait_seconds,
    avg(talked) FILTER (talked >= 0) AS mean_talk_seconds, avg(wrapped) FILTER (wrapped >= 0) AS mean_wrap_seconds,
    avg(talked + wrapped) FILTER (talked >= 0 AND wrapped >= 0) AS mean_handle_seconds
FROM spans
GROUP BY ALL
