SELECT c.source_file, c.row_no, c.case_id, coalesce(k.agent, named.login) AS agent,
    CASE WHEN k.agent IS NOT NULL THEN 'contact' WHEN named.login IS NOT NULL THEN 'name' END AS agent_source,
    k.duration_seconds, r.roster_id
FROM clean_cases c
LEFT JOIN latest_contacts k ON k.contact_id = c.contact_id AND present(k.contact_id)
LEFT JOIN dim_roster named ON named.agent_name = c.nombre_asesor AND present(named.agent_name)
LEFT JOIN dim_roster r ON r.login = coalesce(k.agent, named.login) AND present(r.login)
