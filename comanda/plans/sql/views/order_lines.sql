-- One row per order line.
SELECT local_id, pedido_id, line.producto_id, line.cantidad
FROM (SELECT local_id, pedido_id, unnest(productos) AS line FROM pedidos)
