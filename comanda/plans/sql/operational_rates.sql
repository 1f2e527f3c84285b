WITH metrics (metric, states) AS (
    VALUES ('delivered', ['entregado']),
           ('in_process', ['en_preparacion', 'en_cocina', 'empaquetado']),
           ('in_delivery', ['en_delivery']),
           ('cancelled', ['cancelado'])
)
SELECT local_id, metric, count(*) FILTER (list_contains(states, state)) AS value,
       (round(1000 * value / count(*)) / 10)::DECIMAL(4, 1) AS pct
FROM dashboard_orders, metrics
GROUP BY local_id, metric
