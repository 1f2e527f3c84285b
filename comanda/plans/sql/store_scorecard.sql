WITH totals AS (
    SELECT local_id, count(pedido_id) AS total_pedidos, count(costo) AS priced,
           coalesce(sum(costo), 0) AS total
    FROM locales LEFT JOIN pedidos USING (local_id)
    GROUP BY ALL
)
SELECT local_id, total_pedidos, total AS ganancias_totales,
       (round(total * 100 / greatest(priced, 1))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS ganancia_promedio
FROM totals
