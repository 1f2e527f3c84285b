WITH samples AS (
    SELECT pedido_id, estado, date_sub('minute', hora_inicio, hora_fin) AS minutes
    FROM timed_history
)
SELECT estado, count(DISTINCT pedido_id) AS total_pedidos,
       avg(minutes) AS tiempo_promedio_minutos, min(minutes) AS tiempo_minimo_minutos,
       max(minutes) AS tiempo_maximo_minutos, stddev_samp(minutes) AS desviacion_estandar
FROM samples
WHERE minutes IS NOT NULL
GROUP BY ALL
ORDER BY tiempo_promedio_minutos DESC, samples.estado NULLS LAST
