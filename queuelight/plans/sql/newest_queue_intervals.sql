SELECT * FROM queue_intervals
QUALIFY row_number() OVER (PARTITION BY channel, queue, agent,
    startinterval ORDER BY (file_date, source_file, row_no) DESC) = 1
