WITH posted AS (
    SELECT *, (SELECT min(servicio_factura) FROM roster_history WHERE lower(login) = agent AND load_date = work_date)
        AS billed_service
    FROM worked_seconds
)
SELECT month_of(work_date) AS work_month, billed_service,
    coalesce(sum(seconds) FILTER (billable = 'SI'), 0) / 3600 AS billable_hours,
    coalesce(sum(seconds) FILTER (billable = 'NO'), 0) / 3600 AS other_hours, count(DISTINCT agent) AS agents
FROM posted
GROUP BY ALL
