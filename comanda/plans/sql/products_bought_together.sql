WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY local_id, producto_id) AS baskets,
           count(DISTINCT pedido_id) OVER (PARTITION BY local_id) AS store_baskets
    FROM (SELECT DISTINCT local_id, pedido_id, producto_id FROM order_lines)
    WHERE producto_id IS NOT NULL
)
SELECT local_id, a.producto_id AS product_a, b.producto_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * a.store_baskets / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (local_id, pedido_id)
WHERE a.producto_id < b.producto_id
GROUP BY local_id, a.producto_id, b.producto_id, a.baskets, b.baskets, a.store_baskets
HAVING count(*) >= 3
