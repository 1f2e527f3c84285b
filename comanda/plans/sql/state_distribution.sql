WITH states (dashboard_state) AS (
    VALUES ('pendiente'), ('en_preparacion'), ('en_cocina'), ('empaquetado'), ('en_delivery'),
           ('entregado'), ('cancelado')
), counted AS (
    SELECT local_id, dashboard_state, count(*) AS orders,
           count(*) FILTER (state = dashboard_state) AS total_pedidos
    FROM dashboard_orders, states
    GROUP BY ALL
)
SELECT local_id, dashboard_state, total_pedidos,
       (round(1000 * total_pedidos / orders) / 10)::DECIMAL(4, 1) AS pct_of_all,
       (round(1000 * nullif(total_pedidos, 0) / sum(total_pedidos) OVER store) / 10)::DECIMAL(4, 1)
           AS pct_of_known
FROM counted
WINDOW store AS (PARTITION BY local_id)
