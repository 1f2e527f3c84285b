WITH newest AS (
    SELECT pedido_id, estado AS stage
    FROM timed_history
    WHERE estado IS NOT NULL AND empleado IS DISTINCT FROM 'SYSTEM_RETRY'
    QUALIFY row_number() OVER (
        PARTITION BY pedido_id ORDER BY hora_inicio DESC NULLS LAST, estado_id DESC
    ) = 1
)
SELECT local_id, pedido_id, pedidos.estado AS old_estado,
       coalesce(stage, pedidos.estado) AS estado,
       coalesce(stage, pedidos.estado) IS DISTINCT FROM pedidos.estado AS changed
FROM pedidos LEFT JOIN newest USING (pedido_id)
