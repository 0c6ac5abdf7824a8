WITH RECURSIVE demand AS (
    SELECT channel, time_bucket(INTERVAL 30 MINUTE, started_at) AS interval_start, count(*) AS contacts,
        avg(talk_seconds) FILTER (talk_seconds > 0) AS mean_talk_seconds,
        count(*) * mean_talk_seconds / 1800 AS traffic,
        count(DISTINCT lower(agent)) FILTER (present(agent)) AS agents_seen
    FROM latest_contacts
    WHERE present(channel) AND started_at IS NOT NULL
    GROUP BY 1, 2
    HAVING mean_talk_seconds IS NOT NULL
), trials AS (
    SELECT *, CAST(0 AS BIGINT) AS n, CAST(1 AS DOUBLE) AS blocking, CAST(0 AS DOUBLE) AS level FROM demand
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN n > traffic THEN 1 - n * blocking / (n - traffic * (1 - blocking))
            * exp(-(n - traffic) * CASE channel WHEN 'Voz' THEN 20 ELSE 180 END / mean_talk_seconds) ELSE 0 END AS level
    )
    FROM (SELECT * REPLACE (n + 1 AS n, traffic * blocking / (n + 1 + traffic * blocking) AS blocking) FROM trials
        WHERE level < 0.8)
)
SELECT channel, interval_start, contacts, mean_talk_seconds, traffic, n AS agents_needed, level AS service_level,
    agents_seen
FROM trials
WHERE level >= 0.8
