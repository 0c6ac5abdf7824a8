WITH scored AS (
    SELECT tidy(queue) AS queue, month_of(survey_date) AS survey_month, as_score(satisfaction) AS satisfaction,
        as_score(ease) AS ease, as_score(empathy) AS empathy, tidy(solved) AS solved
    FROM harmonized_surveys
    WHERE present(queue)
)
SELECT queue, survey_month, count(*) AS sessions, count(satisfaction) AS rated, avg(satisfaction) AS mean_satisfaction,
    avg(ease) AS mean_ease, avg(empathy) AS mean_empathy,
    count(*) FILTER (satisfaction >= 4) / nullif(count(satisfaction), 0) AS satisfied_rate,
    count(*) FILTER (solved = 'Si') / nullif(count(*) FILTER (solved IN ('Si', 'No')), 0) AS solved_rate
FROM scored
GROUP BY ALL
