SELECT c.*, t.taxonomy_id, t.back_office, t.offer_applies, s.skill_id, s.queue, r.roster_id, r.login
FROM clean_sales_cases c
LEFT JOIN dim_taxonomy_history t
    ON t.version_date = c.start_month AND [c.level_1, c.level_2, c.level_3]
        IS NOT DISTINCT FROM [t.level_1, t.level_2, t.level_3]
LEFT JOIN latest_contacts k ON k.contact_id = c.contact_id AND present(k.contact_id)
LEFT JOIN dim_skills s ON s.channel = c.channel AND s.queue = k.raw_queue AND present(s.queue)
LEFT JOIN dim_roster r ON r.login = k.agent AND present(r.login)
