SELECT source_file, row_no, case_id, taxonomy_id, days_open, traffic_light, days_left, due_bucket
FROM judged_cases
WHERE closed_at IS NULL
