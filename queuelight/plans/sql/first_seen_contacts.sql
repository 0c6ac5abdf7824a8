SELECT * FROM typed_contacts
WHERE contact_id IS NOT NULL AND trimmed(raw_queue) <> '' AND trimmed(raw_channel) <> ''
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY file_date, source_file, row_no) = 1
