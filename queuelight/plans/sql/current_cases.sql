SELECT * FROM clean_cases
WHERE present(case_id)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY (file_date, source_file, row_no) DESC) = 1
