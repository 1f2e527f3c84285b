WITH actions AS (
    SELECT local_id, empleado AS dni, pedido_id,
           epoch_us(hora_fin) - epoch_us(hora_inicio) AS micros
    FROM timed_history JOIN pedidos USING (pedido_id)
)
SELECT local_id, dni, role, count(pedido_id) AS actions, count(DISTINCT pedido_id) AS total_pedidos,
       avg(micros) FILTER (micros >= 0) / 1e6 AS mean_seconds,
       rank() OVER (PARTITION BY local_id, role ORDER BY count(pedido_id) DESC) AS place
FROM empleados LEFT JOIN actions USING (local_id, dni)
GROUP BY local_id, dni, role
