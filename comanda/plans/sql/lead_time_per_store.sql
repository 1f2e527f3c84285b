SELECT local_id, count(*) AS total_pedidos,
       avg(tiempo_total_minutos) AS tiempo_promedio_minutos,
       min(tiempo_total_minutos) AS tiempo_minimo_minutos,
       max(tiempo_total_minutos) AS tiempo_maximo_minutos
FROM completed_orders
GROUP BY ALL
ORDER BY tiempo_promedio_minutos DESC NULLS LAST, local_id
