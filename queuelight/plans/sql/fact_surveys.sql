WITH sessions AS (
    SELECT * REPLACE (titled(queue) AS queue, lower(agent_name) AS agent_name) FROM harmonized_surveys
        WHERE queue IS NOT NULL
)
SELECT v.*, k.raw_channel, k.agent, k.talk_seconds, k.started_at, c.case_id, c.taxonomy_id, c.level_1, c.level_2,
    c.level_3,
    c.customer_id, c.nombre_cliente, c.nombre_aliado, c.numero_pedido, c.ans_verdict, c.sla_verdict, c.comment,
    c.solution,
    s.skill_id, r.roster_id
FROM sessions v
LEFT JOIN latest_contacts k ON k.contact_id = v.session_id AND present(k.contact_id)
LEFT JOIN fact_cases c ON c.contact_id = v.session_id AND present(c.contact_id)
LEFT JOIN dim_skills s ON s.channel = k.raw_channel AND s.queue = v.queue AND present(s.channel) AND present(s.queue)
LEFT JOIN dim_roster r ON lower(r.agent_name) = v.agent_name AND present(r.agent_name)
