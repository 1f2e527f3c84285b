SELECT * FROM completed_orders
ORDER BY tiempo_total_minutos DESC NULLS LAST, local_id, pedido_id
