SELECT source_file, row_no, id_de_contacto, canal, cola, agente, marca_de_tiempo_de_inicio
FROM contacts
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no) <= 5
