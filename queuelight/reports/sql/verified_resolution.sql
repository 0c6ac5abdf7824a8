SELECT case_id, customer_id, lead(case_id) OVER reason AS next_case_id,
    CAST(floor(epoch(lead(opened_at) OVER reason - opened_at)) AS BIGINT) AS gap_seconds,
    coalesce(gap_seconds > 604800, true) AS held
FROM current_cases
WHERE present(customer_id) AND opened_at IS NOT NULL
WINDOW reason AS (PARTITION BY customer_id, level_1, level_2, level_3 ORDER BY opened_at, case_id)
QUALIFY resolved = 'Si'
