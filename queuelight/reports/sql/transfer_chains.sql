WITH RECURSIVE nodes AS (
    SELECT contact_id, previous_id, queue FROM latest_contacts WHERE present(contact_id)
), chains AS (
    SELECT contact_id, contact_id AS root_id, CAST(0 AS BIGINT) AS hops, queue AS root_queue
    FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM nodes p WHERE p.contact_id = n.previous_id)
    UNION ALL
    SELECT n.contact_id, root_id, hops + 1, root_queue FROM chains c JOIN nodes n ON n.previous_id = c.contact_id
)
SELECT contact_id, root_id, hops, root_queue, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size,
    root_id IS NULL AS in_loop
FROM nodes
LEFT JOIN chains USING (contact_id)
