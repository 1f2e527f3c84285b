WITH counted AS (
    SELECT local_id, count(*) AS total_pedidos,
           count(*) FILTER (state = 'entregado') AS entregados,
           count(*) FILTER (
               state IN ('en_preparacion', 'en_cocina', 'empaquetado', 'en_delivery')
           ) AS en_proceso,
           count(*) FILTER (state = 'pendiente') AS pendientes,
           count(*) FILTER (state = 'cancelado') AS cancelados,
           coalesce(sum(costo) FILTER (state = 'entregado'), 0) AS ingresos
    FROM dashboard_orders
    GROUP BY ROLLUP (local_id)
)
SELECT *,
       (round(1000 * entregados / greatest(total_pedidos, 1)) / 10)::DECIMAL(4, 1) AS tasa_entrega,
       (round(ingresos * 100 / greatest(entregados, 1))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS ticket_promedio
FROM counted
