WITH newest AS (
    SELECT *, TIMESTAMP '2025-05-05' AS checked_at
    FROM timed_history
    WHERE hora_inicio <= checked_at
    QUALIFY row_number() OVER (
        PARTITION BY pedido_id ORDER BY hora_inicio DESC, estado_id DESC
    ) = 1
)
SELECT local_id, pedido_id, newest.estado, empleado, hora_inicio AS since,
       date_sub('minute', hora_inicio, checked_at) AS stalled_minutes
FROM newest JOIN pedidos USING (pedido_id)
WHERE coalesce(newest.estado, '') NOT IN ('recibido', 'fallido')
  AND hora_inicio < checked_at - INTERVAL 900 SECOND
