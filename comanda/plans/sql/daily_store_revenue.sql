WITH days AS (
    SELECT local_id, created_at::DATE AS order_date, count(*) AS total_pedidos,
           count(DISTINCT correo) AS customers, coalesce(sum(costo), 0) AS revenue,
           coalesce(sum(costo) FILTER (estado = 'recibido'), 0) AS delivered_revenue
    FROM timed_orders
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER calendar AS revenue_to_date
FROM days
WINDOW calendar AS (PARTITION BY local_id ORDER BY order_date)
