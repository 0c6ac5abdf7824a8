SELECT * FROM typed_contacts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY (file_date, source_file, row_no) DESC) = 1
    AND raw_queue IS NOT NULL
