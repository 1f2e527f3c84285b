SELECT argument, local_id, count(*) AS total_pedidos,
       sum(costo)::DOUBLE AS ganancias_totales, avg(costo) AS ganancia_promedio
FROM pedidos
JOIN (VALUES ('LOCAL-001'), (''), ('x'' OR ''1''=''1')) AS runs (argument)
  ON argument IN ('', local_id)
GROUP BY ALL
