SELECT *, state IN (SELECT lower(atributo) FROM lookup_lists WHERE list_name = 'state_classes'
    AND aplica_ocupacion = 'SI') AS occupied
FROM state_seconds
WHERE state <> 'contacts missed' AND present(agent) AND work_date IS NOT NULL
