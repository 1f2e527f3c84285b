SELECT local_id, count(*) AS total_pedidos,
       sum(costo)::DOUBLE AS ganancias_totales, avg(costo) AS ganancia_promedio
FROM pedidos
GROUP BY ALL
ORDER BY ganancias_totales DESC NULLS LAST, local_id
