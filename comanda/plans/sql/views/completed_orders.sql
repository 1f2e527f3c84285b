-- The orders whose history begins as placed and ends as delivered, with the time between.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY pedido_id ORDER BY hora_inicio NULLS LAST, estado_id
           ) AS from_start,
           row_number() OVER (
               PARTITION BY pedido_id
               ORDER BY hora_fin DESC NULLS LAST, hora_inicio DESC NULLS LAST, estado_id DESC
           ) AS from_end
    FROM timed_history
)
SELECT local_id, pedido_id, opening.hora_inicio AS inicio, closing.hora_fin AS fin,
       date_sub('minute', inicio, fin) AS tiempo_total_minutos,
       date_sub('hour', inicio, fin) AS tiempo_total_horas
FROM pedidos JOIN ranked AS opening USING (pedido_id) JOIN ranked AS closing USING (pedido_id)
WHERE opening.from_start = 1 AND opening.estado = 'procesando'
  AND closing.from_end = 1 AND closing.estado = 'recibido'
