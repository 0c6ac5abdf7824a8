-- Each current case once, under the first entry of its reason.
SELECT * FROM judged_cases
SEMI JOIN current_cases USING (source_file, row_no)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY taxonomy_id) = 1
