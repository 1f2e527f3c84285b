SELECT ['store_category', 'store', 'category', 'chain'][grouping(local_id, categoria) + 1] AS level,
       local_id, categoria, count(DISTINCT (local_id, pedido_id)) AS total_pedidos,
       sum(cantidad)::BIGINT AS units,
       sum(coalesce(precio, 0)::DECIMAL(28, 2) * cantidad) AS list_value
FROM order_lines JOIN productos USING (local_id, producto_id)
WHERE cantidad >= 1
GROUP BY CUBE (local_id, categoria)
HAVING count(*) > 0
