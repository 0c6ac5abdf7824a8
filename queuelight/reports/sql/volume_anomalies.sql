WITH usable AS (
    SELECT queue, start_date FROM latest_contacts WHERE present(queue) AND start_date IS NOT NULL
), grid AS (
    SELECT queue, unnest((SELECT list(DISTINCT start_date) FROM usable)) AS work_date
        FROM (SELECT DISTINCT queue FROM usable)
), days AS (
    SELECT g.queue, work_date, count(u.queue) AS contacts,
        median(count(u.queue)) OVER (PARTITION BY g.queue, isodow(work_date)) AS usual
    FROM grid g
    LEFT JOIN usable u ON u.queue = g.queue AND u.start_date = g.work_date
    GROUP BY 1, 2
)
SELECT *, median(abs(contacts - usual)) OVER (PARTITION BY queue, isodow(work_date)) AS spread,
    (contacts - usual) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly
FROM days
