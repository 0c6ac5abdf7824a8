SELECT agent, work_date, sum(seconds) AS logged_seconds,
    coalesce(sum(seconds) FILTER (occupied), 0) AS occupied_seconds,
    coalesce(sum(seconds) FILTER (state = 'agent idle time'), 0) AS idle_seconds,
    occupied_seconds / nullif(occupied_seconds + idle_seconds, 0) AS occupancy,
    min(start_time) AS first_interval, max(start_time) AS last_interval
FROM worked_seconds
GROUP BY 1, 2
