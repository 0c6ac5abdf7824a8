SELECT back_office, month_of(end_date) AS end_month, count(*) AS closed_cases,
    count(*) FILTER (ans_verdict = 'Cumple') AS ans_met, count(*) FILTER (sla_verdict = 'Cumple') AS sla_met,
    ans_met / nullif(count(ans_verdict), 0) AS ans_rate, sla_met / nullif(count(sla_verdict), 0) AS sla_rate,
    list(ans_elapsed ORDER BY ans_elapsed NULLS LAST)[(count(ans_elapsed) + 1) // 2] AS median_days,
    list(ans_elapsed ORDER BY ans_elapsed NULLS LAST)[(count(ans_elapsed) * 9 + 9) // 10] AS p90_days
FROM judged_current_cases
WHERE closed_at IS NOT NULL
GROUP BY 1, 2
