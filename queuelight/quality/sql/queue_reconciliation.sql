WITH answered AS (
    SELECT CAST(connected_at AS DATE) AS work_date, queue,
        count(*) AS n FROM latest_contacts WHERE agent IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT CAST(wall_time(startinterval) AS DATE) AS work_date, tidy(queue) AS queue,
        CAST(sum(coalesce(contacts_handled, 0)) AS BIGINT) AS n
    FROM newest_queue_intervals
    GROUP BY 1, 2
)
SELECT work_date, queue, coalesce(a.n, 0) AS contact_count, coalesce(r.n, 0) AS report_count,
    contact_count - report_count AS difference,
    CASE WHEN r.n IS NULL THEN 'contacts_only' WHEN a.n IS NULL THEN 'report_only' WHEN a.n = r.n THEN 'equal'
        ELSE 'different' END AS status
FROM answered a
FULL JOIN reported r USING (work_date, queue)
WHERE work_date IS NOT NULL AND present(queue)
