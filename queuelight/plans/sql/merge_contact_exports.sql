WITH months AS (
    SELECT DISTINCT month_of(file_date) AS batch_month FROM contacts
), before AS (
    SELECT * FROM months JOIN typed_contacts ON file_date < batch_month
    QUALIFY row_number() OVER (PARTITION BY batch_month, contact_id ORDER BY (file_date, source_file, row_no) DESC) = 1
        AND raw_queue IS NOT NULL
), afterwards AS (
    SELECT * FROM months JOIN typed_contacts ON month_of(file_date) <= batch_month
    QUALIFY row_number() OVER (PARTITION BY batch_month, contact_id ORDER BY (file_date, source_file, row_no) DESC) = 1
        AND raw_queue IS NOT NULL
), compared AS (
    SELECT coalesce(a.batch_month, b.batch_month) AS batch_month, b.row_no IS NOT NULL AS was_in,
        a.row_no IS NOT NULL AS is_in,
        a.source_file <> b.source_file OR a.row_no <> b.row_no AS other_row,
        a.start_date IS DISTINCT FROM b.start_date AS other_day
    FROM afterwards a
    FULL JOIN before b ON a.batch_month = b.batch_month AND a.contact_id IS NOT DISTINCT FROM b.contact_id
)
SELECT batch_month, count(*) FILTER (NOT was_in) AS inserted, count(*) FILTER (other_row) AS replaced,
    count(*) FILTER (other_row AND other_day) AS moved, count(*) FILTER (NOT is_in) AS deleted,
    count(*) FILTER (is_in) AS total_rows
FROM months
LEFT JOIN compared USING (batch_month)
GROUP BY ALL
