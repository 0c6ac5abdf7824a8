WITH minutes AS (
    SELECT channel, moment, count(*) AS n
    FROM (SELECT channel, unnest(generate_series(started_at, ended_at, INTERVAL 1 MINUTE)) AS moment
        FROM latest_contacts)
    GROUP BY ALL
)
SELECT channel, CAST(moment AS DATE) AS work_date, max(n) AS peak_contacts,
    first(moment ORDER BY n DESC, moment) AS peak_at,
    CAST(sum(n) AS BIGINT) AS contact_minutes, count(*) AS busy_minutes
FROM minutes
GROUP BY ALL
