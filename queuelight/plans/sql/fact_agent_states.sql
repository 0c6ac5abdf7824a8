SELECT a.agent, a.work_date, a.start_time, a.state, a.seconds, a.billable, r.roster_id,
    l.aplica_ocupacion AS occupied, l.auxiliares AS state_group, a.source_file, a.file_date, a.row_no
FROM state_seconds a
LEFT JOIN dim_roster r ON lower(r.login) = a.agent AND present(r.login)
LEFT JOIN lookup_lists l ON l.list_name = 'state_classes' AND lower(l.atributo) = a.state
