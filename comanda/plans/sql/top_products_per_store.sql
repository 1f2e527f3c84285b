WITH sold AS (
    SELECT local_id, producto_id, nombre, stock, sum(cantidad)::BIGINT AS units,
           count(DISTINCT pedido_id) AS total_pedidos
    FROM order_lines JOIN productos USING (local_id, producto_id)
    WHERE cantidad >= 1
    GROUP BY ALL
)
SELECT local_id, producto_id,
       row_number() OVER (PARTITION BY local_id ORDER BY units DESC, producto_id)::INT AS place,
       nombre, stock, units, total_pedidos,
       units / sum(units) OVER (PARTITION BY local_id) AS share
FROM sold
QUALIFY place <= 10
