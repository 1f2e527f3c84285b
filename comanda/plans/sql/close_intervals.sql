SELECT pedido_id, estado_id, row_number() OVER in_order AS seq, estado, hora_inicio,
       CASE
           WHEN lead(empleado) OVER in_order = 'SYSTEM_RETRY' THEN NULL
           WHEN lead(hora_inicio) OVER in_order IS NOT NULL THEN lead(hora_inicio) OVER in_order
           WHEN estado IN ('recibido', 'fallido') THEN hora_inicio
       END AS hora_fin
FROM timed_history
WHERE hora_inicio IS NOT NULL
WINDOW in_order AS (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id)
