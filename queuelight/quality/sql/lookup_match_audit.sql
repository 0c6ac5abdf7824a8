WITH wanted AS (
    SELECT 'contact_agent' AS lookup, [agent] AS parts, present(agent) AS usable FROM latest_contacts
    UNION ALL SELECT 'contact_skill', [channel, queue], present(channel) AND present(queue) FROM latest_contacts
    UNION ALL SELECT 'case_adviser', [nombre_asesor], present(nombre_asesor) FROM clean_cases
    UNION ALL SELECT 'case_reason', [level_1, level_2, level_3], true FROM clean_cases
), offered AS (
    SELECT 'contact_agent' AS lookup, [login] AS parts FROM dim_roster
    UNION ALL SELECT 'contact_skill', [channel, queue] FROM dim_skills
    UNION ALL SELECT 'case_adviser', [agent_name] FROM dim_roster
    UNION ALL SELECT 'case_reason', [level_1, level_2, level_3] FROM dim_taxonomy
), respelt AS (
    SELECT DISTINCT lookup, list_transform(parts, lambda part: tidy(part)) AS parts FROM offered
), outcomes AS (
    SELECT w.lookup, usable, r.lookup IS NOT NULL AS found_when_tidied,
        CASE WHEN usable THEN (SELECT count(*) FROM offered o WHERE o.lookup = w.lookup AND o.parts
            IS NOT DISTINCT FROM w.parts) END AS n
    FROM wanted w
    LEFT JOIN respelt r ON r.lookup = w.lookup AND r.parts
        IS NOT DISTINCT FROM list_transform(w.parts, lambda part: tidy(part))
)
SELECT lookup, count(usable) AS left_rows, count(*) FILTER (NOT usable) AS no_key, count(*) FILTER (n = 0) AS unmatched,
    count(*) FILTER (n = 1) AS matched_once, count(*) FILTER (n > 1) AS matched_many,
    CAST(coalesce(sum(n - 1) FILTER (n > 1), 0) AS BIGINT) AS extra_rows,
    count(*) FILTER (n = 0 AND found_when_tidied) AS recoverable
FROM unnest(['contact_agent', 'contact_skill', 'case_adviser', 'case_reason']) AS lookups(lookup)
LEFT JOIN outcomes USING (lookup)
GROUP BY ALL
