WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS occurrences
    FROM crm_cases UNPIVOT (raw_value FOR column_name IN (nombre_cliente, nombre_aliado, nombre_asesor, subtipo, skill))
    GROUP BY ALL
)
SELECT *, trimmed(raw_value) AS trimmed, plain(raw_value) AS folded, tidy(raw_value) AS tidied,
    lower(folded) AS lowered, upper(folded) AS uppered
FROM spellings
