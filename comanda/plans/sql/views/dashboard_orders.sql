-- The orders under the dashboard's names for their states.
SELECT local_id, pedido_id, costo,
       CASE
           WHEN estado = 'procesando' THEN 'pendiente'
           WHEN estado IN ('cocina_completa', 'cocinando') THEN 'en_cocina'
           WHEN estado IN ('empaquetando', 'empacando') THEN 'empaquetado'
           WHEN estado IN ('pedido_en_camino', 'entrega_delivery', 'enviando') THEN 'en_delivery'
           WHEN estado = 'recibido' THEN 'entregado'
           WHEN estado = 'fallido' THEN 'cancelado'
           ELSE estado
       END AS state
FROM pedidos
