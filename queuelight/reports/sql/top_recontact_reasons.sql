WITH reasons AS (
    SELECT CAST(date_trunc('week', r.start_date) AS DATE) AS week_start, k.channel, r.taxonomy_id,
        count(*) AS contacts, count(*) FILTER (is_recontact = 1) AS recontacts
    FROM repeat_contacts r
    JOIN latest_contacts k ON k.contact_id IS NOT DISTINCT FROM r.contact_id
    WHERE present(r.customer_id) AND r.start_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, channel,
    CAST(row_number() OVER (same_week ORDER BY recontacts DESC, contacts DESC, taxonomy_id) AS INTEGER) AS place,
    taxonomy_id, level_1, level_2, level_3, contacts, recontacts, recontacts / sum(recontacts) OVER same_week AS share
FROM reasons
JOIN dim_taxonomy USING (taxonomy_id)
WINDOW same_week AS (PARTITION BY week_start, channel)
QUALIFY place <= 5 AND recontacts > 0
