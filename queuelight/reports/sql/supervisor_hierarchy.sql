WITH RECURSIVE reports AS (
    SELECT DISTINCT agent_name, supervisor FROM dim_roster WHERE present(agent_name) AND present(supervisor)
), paths AS (
    SELECT DISTINCT [agent_name] AS path FROM reports
    UNION ALL
    SELECT list_append(path, supervisor) FROM paths JOIN reports ON agent_name = path[-1]
        WHERE NOT list_contains(path, supervisor)
), members AS (
    SELECT path[-1] AS manager, path[1] AS agent_name,
        min(len(path) - 1) AS steps FROM paths WHERE len(path) > 1 GROUP BY ALL
), workload AS (
    SELECT manager, count(*) AS n
    FROM (SELECT DISTINCT manager,
        lower(login) AS login FROM members JOIN dim_roster USING (agent_name) WHERE present(login))
    JOIN latest_contacts ON lower(agent) = login
    GROUP BY ALL
)
SELECT manager, count(*) AS team_size, count(*) FILTER (steps = 1) AS direct_reports, max(steps) AS levels,
    coalesce(max(n), 0) AS team_contacts
FROM members
LEFT JOIN workload USING (manager)
GROUP BY ALL
