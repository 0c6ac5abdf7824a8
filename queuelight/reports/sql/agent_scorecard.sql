WITH handled AS (
    SELECT lower(agent) AS agent, month_of(start_date) AS work_month, talk_seconds,
        CASE WHEN present(contact_id) THEN contact_id END AS contact_id
    FROM latest_contacts
    WHERE present(agent) AND start_date IS NOT NULL
), talk AS (
    SELECT agent, work_month, count(*) AS contacts, avg(talk_seconds) AS mean_talk_seconds FROM handled GROUP BY ALL
), outcomes AS (
    SELECT agent, work_month, count(case_id) AS cases, count(*) FILTER (resolved = 'Si') AS resolved_cases,
        count(*) FILTER (offer = 'Si') AS accepted_offers
    FROM handled LEFT JOIN current_cases USING (contact_id)
    GROUP BY ALL
), ratings AS (
    SELECT agent, work_month, avg(as_score(satisfaction)) AS mean_satisfaction
    FROM handled LEFT JOIN harmonized_surveys ON session_id = contact_id
    GROUP BY ALL
), teams AS (
    SELECT lower(login) AS agent, first(supervisor ORDER BY roster_id) AS supervisor FROM dim_roster GROUP BY ALL
)
SELECT agent, work_month, supervisor, contacts, mean_talk_seconds, cases, resolved_cases, accepted_offers,
    mean_satisfaction,
    rank() OVER (PARTITION BY supervisor, work_month ORDER BY resolved_cases DESC) AS team_rank
FROM talk
JOIN outcomes USING (agent, work_month)
JOIN ratings USING (agent, work_month)
LEFT JOIN teams USING (agent)
