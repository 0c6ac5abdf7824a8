SELECT source_file, row_no, case_id, taxonomy_id, fcr_marker, fcr_eligible, fcr_misclassified, fcr_disagrees
FROM judged_cases
