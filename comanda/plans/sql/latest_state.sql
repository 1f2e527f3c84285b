SELECT pedido_id, estado_id, estado, hora_inicio, hora_fin, empleado,
       count(*) OVER (PARTITION BY pedido_id) AS history_rows
FROM timed_history
QUALIFY row_number() OVER (
    PARTITION BY pedido_id ORDER BY hora_inicio DESC NULLS LAST, estado_id DESC
) = 1
