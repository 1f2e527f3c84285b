WITH priced AS (
    SELECT local_id, pedido_id, count(*) AS matched,
           sum(precio::DECIMAL(28, 2) * cantidad) AS total
    FROM order_lines JOIN productos USING (local_id, producto_id)
    GROUP BY ALL
)
SELECT local_id, pedido_id, coalesce(len(productos), 0)::INT AS line_count,
       (line_count - coalesce(matched, 0))::INT AS unmatched_lines,
       coalesce(total, 0) AS catalog_total, costo, costo - catalog_total AS difference
FROM pedidos LEFT JOIN priced USING (local_id, pedido_id)
