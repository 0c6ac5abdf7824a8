WITH marked AS (
    SELECT *, lag((load_date + 1, servicio, jefe_inmediato, estado)) OVER person
        IS DISTINCT FROM (load_date, servicio, jefe_inmediato, estado) AS begins
    FROM roster_history
    WINDOW person AS (PARTITION BY identificacion, id_workday, login ORDER BY load_date)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY identificacion, id_workday, login ORDER BY load_date) AS spell
        FROM marked
)
SELECT identificacion, id_workday, login, min(load_date) AS valid_from, max(load_date) AS valid_to,
    servicio, jefe_inmediato, estado, count(*) AS days,
    max(load_date) = (SELECT max(load_date) FROM roster_history) AS is_current
FROM numbered
GROUP BY identificacion, id_workday, login, servicio, jefe_inmediato, estado, spell
