WITH kept AS (
    SELECT CASE q.channel WHEN 'Voice' THEN 'Voz' ELSE q.channel END AS channel, titled(folded(q.queue)) AS queue,
        lower(agent) AS agent, CAST(wall_time(startinterval) AS DATE) AS work_date,
        strftime(wall_time(startinterval), '%H:%M:%S') AS start_time,
        CASE WHEN q.channel IN ('Voz', 'Voice') THEN contacts_answered_in_20_seconds
            ELSE contacts_answered_in_180_seconds END AS answered_in_threshold,
        contacts_answered_in_20_seconds, contacts_answered_in_180_seconds, contacts_handled, contacts_queued,
        contacts_abandoned, source_file, file_date, row_no
    FROM newest_queue_intervals q
    WHERE q.channel IS NOT NULL AND q.queue IS NOT NULL
)
SELECT k.* EXCLUDE (source_file, file_date, row_no), s.skill_id, r.roster_id, k.source_file, k.file_date, k.row_no
FROM kept k
LEFT JOIN dim_skills s ON s.channel = k.channel AND s.queue = k.queue AND present(s.channel) AND present(s.queue)
LEFT JOIN dim_roster r ON lower(r.login) = k.agent AND present(r.login)
