SELECT source_file, row_no, case_id, taxonomy_id, ans_days, ans_day_type, ans_elapsed, ans_verdict,
    sla_days, sla_day_type, sla_elapsed, sla_verdict
FROM judged_cases
