SELECT c.*, n.* EXCLUDE (case_id), u.touched_on, u.days_untouched, u.untouched_bucket,
    a.duration_seconds, a.agent, a.agent_source, a.roster_id, s.skill_id,
    j.taxonomy_id, j.fcr_marker, j.ans_days, j.ans_day_type, j.sla_days, j.sla_day_type, j.back_office,
    j.fcr_eligible, j.fcr_misclassified, j.fcr_disagrees, j.ans_elapsed, j.ans_verdict, j.sla_elapsed, j.sla_verdict,
    j.days_open, j.days_left, j.traffic_light, j.due_bucket, strftime(c.opened_at, '%H:%M:%S') AS start_time
FROM clean_cases c
JOIN judged_cases j ON j.source_file = c.source_file AND j.row_no = c.row_no
JOIN case_agent_resolution a ON a.source_file = c.source_file AND a.row_no = c.row_no
LEFT JOIN case_untouched_age u ON u.source_file = c.source_file AND u.row_no = c.row_no
LEFT JOIN latest_comment n ON n.case_id = c.case_id
LEFT JOIN dim_skills s ON s.channel = c.channel AND s.queue = c.skill AND present(s.queue)
