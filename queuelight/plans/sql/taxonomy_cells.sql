-- The cells under the headers of every workbook that has them all.
WITH lines AS (
    SELECT * REPLACE (CASE folder WHEN 'history' THEN cells[3:] ELSE cells END AS cells),
        row_number() OVER (PARTITION BY folder, source_file ORDER BY row_no) - CASE folder WHEN 'history' THEN 1
            ELSE 2 END AS line
    FROM taxonomy_sheets
    WHERE row_no <> 1 AND cells[CASE folder WHEN 'history' THEN 2 ELSE 3 END] IS NOT NULL
)
SELECT d.folder, d.source_file, d.file_date, d.row_no,
    d.cells[list_position(h.cells, 'PRODUCTO')] AS producto,
    d.cells[list_position(h.cells, 'TIPO')] AS tipo,
    d.cells[list_position(h.cells, 'SUBTIPO')] AS subtipo,
    d.cells[list_position(h.cells, 'PRI')] AS pri,
    d.cells[list_position(h.cells, '¿Debe quedar predefinido?')] AS predefinido,
    d.cells[list_position(h.cells, 'Nuevo ANS')] AS ans,
    d.cells[list_position(h.cells, 'Tipo de día')] AS dia,
    d.cells[list_position(h.cells, 'BO A QUE PERTENECE')] AS bo,
    d.cells[list_position(h.cells, 'ANS/SLA')] AS sla,
    d.cells[list_position(h.cells, 'Aplica para ambos canales ')] AS aplica
FROM lines d
JOIN lines h ON h.folder = d.folder AND h.source_file = d.source_file AND h.line = 0
WHERE d.line > 0
    AND list_has_all(h.cells, ['PRODUCTO', 'TIPO', 'SUBTIPO', 'PRI', '¿Debe quedar predefinido?', 'Nuevo ANS',
        'Tipo de día', 'BO A QUE PERTENECE', 'ANS/SLA'])
    AND (d.folder = 'current' OR list_contains(h.cells, 'Aplica para ambos canales '))
