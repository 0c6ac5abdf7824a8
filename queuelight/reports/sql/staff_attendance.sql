WITH rostered AS (
    SELECT lower(plain(login)) AS person, load_date AS work_date, servicio AS service, jefe_inmediato AS supervisor
    FROM roster_history
    WHERE present(person)
    QUALIFY row_number() OVER (PARTITION BY person, load_date ORDER BY servicio, jefe_inmediato) = 1
), worked AS (
    SELECT DISTINCT lower(plain(agent)) AS person, work_date
    FROM fact_agent_states
    WHERE present(person) AND work_date IS NOT NULL AND seconds > 0 AND state <> 'contacts missed'
)
SELECT person AS login, work_date, service, supervisor,
    CASE WHEN work_date NOT IN (SELECT load_date FROM roster_history) THEN 'no_roster'
        WHEN work_date NOT IN (SELECT w.work_date FROM worked w) THEN 'no_activity'
        WHEN rostered.person IS NULL THEN 'unrostered'
        WHEN worked.person IS NOT NULL THEN 'present'
        ELSE 'absent' END AS attendance
FROM rostered
FULL JOIN worked USING (person, work_date)
