-- Exported cases without tests and without repeats inside a file.
SELECT * EXCLUDE (row_no), min(row_no) AS row_no
FROM crm_cases
WHERE subtipo IS NULL OR subtipo NOT IN ('CHAT DE PRUEBA', 'LLAMADA DE PRUEBA', 'PRUEBAS PCO')
GROUP BY ALL
