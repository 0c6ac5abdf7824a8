SELECT contact_id, channel, queue, agent, started_at, ended_at, duration_seconds, source_file, file_date, row_no
FROM latest_contacts
