SELECT unnest(['global', 'local']) AS destination, nullif(COLUMNS(*), '') AS '\0' FROM case_comments
