WITH known AS (
    SELECT DISTINCT agent_name FROM dim_roster WHERE present(agent_name)
), advisers AS (
    SELECT nombre_asesor AS adviser_name, count(*) AS case_rows
    FROM clean_cases
    WHERE present(nombre_asesor) AND nombre_asesor NOT IN (SELECT agent_name FROM known)
    GROUP BY ALL
), nearest AS (
    SELECT *, CAST(levenshtein(adviser_name, agent_name) AS INTEGER) AS distance
    FROM advisers
    LEFT JOIN known ON levenshtein(adviser_name, agent_name) <= 2
    QUALIFY rank() OVER (PARTITION BY adviser_name ORDER BY distance) = 1
)
SELECT adviser_name, case_rows, min(agent_name) AS matched_name, distance, count(agent_name) AS candidates
FROM nearest
GROUP BY ALL
