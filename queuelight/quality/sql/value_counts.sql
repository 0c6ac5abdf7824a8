SELECT column_name, value, count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
FROM crm_cases UNPIVOT (
    value FOR column_name IN (producto, tipo, subtipo, canal_de_atencion, skill, se_resolvio_el_contacto,
        ofrecimiento_efectivo)
)
GROUP BY column_name, value
