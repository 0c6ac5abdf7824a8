SELECT trimmed(numero_de_telefono_del_cliente) AS phone, count(*) AS estimated_rows,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM contacts
WHERE present(numero_de_telefono_del_cliente)
GROUP BY 1
QUALIFY estimated_rows * 500 >= total_rows
