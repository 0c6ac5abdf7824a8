WITH days AS (
    SELECT work_date, tidy(channel) AS channel, tidy(queue) AS queue,
        CAST(sum(coalesce(contacts_queued, 0)) AS BIGINT) AS queued,
        CAST(sum(coalesce(contacts_handled, 0)) AS BIGINT) AS handled,
        CAST(sum(coalesce(contacts_abandoned, 0)) AS BIGINT) AS abandoned,
        CAST(sum(coalesce(answered_in_threshold, 0)) AS BIGINT) AS in_threshold
    FROM (SELECT DISTINCT * EXCLUDE (skill_id, roster_id) FROM fact_queue_kpis)
    WHERE work_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, in_threshold / nullif(queued, 0) AS service_level, abandoned / nullif(queued, 0) AS abandon_rate,
    (
        SELECT sum(w.in_threshold) / nullif(sum(w.queued), 0) FROM days w
        WHERE w.channel = d.channel AND w.queue = d.queue AND w.work_date BETWEEN d.work_date - 6 AND d.work_date
    ) AS service_level_7d
FROM days d
