WITH notes AS (
    SELECT tidy(radicado) AS case_id, comentario AS comment, solucion AS solution,
        coalesce(fecha_comentario, fecha_ultimo_cambio) AS comment_date, mixed_time(comment_date) AS commented_at,
        numero_pedido AS comment_order, fecha_ultimo_cambio AS comment_changed, tidy(nombre_ultimo_cambio) AS editor
    FROM case_comments
)
SELECT * FROM notes
WHERE present(case_id)
QUALIFY row_number() OVER (
    PARTITION BY case_id
    ORDER BY comment_date DESC NULLS FIRST, comment DESC NULLS LAST, solution DESC NULLS LAST,
        comment_order DESC NULLS LAST, comment_changed DESC NULLS LAST, editor DESC NULLS LAST
) = 1
