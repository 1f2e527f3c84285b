WITH moves AS (
    SELECT pedido_id, estado AS from_estado, lead(estado) OVER in_order AS to_estado,
           epoch_us(lead(hora_inicio) OVER in_order) - epoch_us(hora_inicio) AS micros
    FROM timed_history
    WHERE estado IS NOT NULL AND hora_inicio IS NOT NULL
    WINDOW in_order AS (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id)
)
SELECT from_estado, to_estado, count(*) AS transitions, count(DISTINCT pedido_id) AS total_pedidos,
       count(*) / sum(count(*)) OVER (PARTITION BY from_estado) AS share,
       avg(micros) / 1e6 AS mean_seconds
FROM moves
WHERE to_estado IS NOT NULL
GROUP BY from_estado, to_estado
