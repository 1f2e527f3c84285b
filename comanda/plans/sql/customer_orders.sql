SELECT correo,
       row_number() OVER (
           PARTITION BY correo ORDER BY created_at NULLS LAST, local_id, pedido_id
       ) AS order_no,
       count(*) OVER (PARTITION BY correo) AS total_orders,
       local_id, pedido_id, created_at, costo, estado
FROM timed_orders
WHERE correo IN (SELECT correo FROM usuarios)
