SELECT local_id, pedido_id, estado_id, visit.estado, hora_inicio, hora_fin,
       row_number() OVER (
           PARTITION BY local_id, pedido_id ORDER BY hora_inicio NULLS LAST, estado_id
       ) AS rn_first,
       row_number() OVER (
           PARTITION BY local_id, pedido_id
           ORDER BY hora_fin DESC NULLS LAST, hora_inicio DESC NULLS LAST, estado_id DESC
       ) AS rn_last
FROM timed_history AS visit JOIN pedidos USING (pedido_id)
