WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY local_id) AS total_items,
           row_number() OVER (
               PARTITION BY local_id ORDER BY tiempo_total_minutos DESC NULLS LAST, pedido_id
           ) AS place
    FROM completed_orders
)
SELECT local_id, pedido_id, tiempo_total_minutos, place, (place + 9) // 10 AS page,
       total_items, (total_items + 9) // 10 AS total_pages,
       page < total_pages AS has_next, page > 1 AS has_prev
FROM numbered
