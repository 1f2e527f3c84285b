SELECT local_id, pedido_id, estado, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS LAST, local_id, pedido_id) AS place,
       row_number() OVER (
           PARTITION BY estado ORDER BY created_at DESC NULLS LAST, local_id, pedido_id
       ) AS place_in_state
FROM timed_orders
