WITH RECURSIVE links AS (
    SELECT DISTINCT c.customer_id, trimmed(k.phone) AS phone
    FROM clean_cases c
    JOIN latest_contacts k USING (contact_id)
    WHERE present(contact_id) AND present(c.customer_id) AND present(k.phone)
), private AS (
    SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY phone) <= 10
), reached AS (
    SELECT customer_id, customer_id AS other FROM clean_cases WHERE present(customer_id)
    UNION
    SELECT r.customer_id, b.customer_id FROM reached r JOIN private a
        ON a.customer_id = r.other JOIN private b USING (phone)
), members AS (
    SELECT customer_id, min(other) AS group_id, count(*) AS group_customers FROM reached GROUP BY ALL
), phones AS (
    SELECT group_id, count(DISTINCT phone) AS group_phones FROM members LEFT JOIN private USING (customer_id)
        GROUP BY ALL
)
SELECT members.*, group_phones FROM members JOIN phones USING (group_id)
