SELECT CAST(3 - grouping(start_month) - grouping(channel) - grouping(level_1) AS INTEGER) AS depth, start_month,
    channel, level_1,
    count(*) AS eligible, count(*) FILTER (resolved = 'Si') AS resolved_cases,
    count(*) FILTER (fcr_disagrees = 1) AS disagreeing,
    resolved_cases / eligible AS fcr_rate
FROM (SELECT *, month_of(start_date) AS start_month FROM judged_current_cases WHERE fcr_eligible = 1)
GROUP BY ROLLUP (start_month, channel, level_1)
HAVING count(*) > 0
