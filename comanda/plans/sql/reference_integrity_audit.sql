WITH refs (link, reference, found) AS (
    SELECT 'order_store', local_id, local_id IN (SELECT local_id FROM locales) FROM pedidos
    UNION ALL
    SELECT 'product_store', local_id, local_id IN (SELECT local_id FROM locales) FROM productos
    UNION ALL
    SELECT 'employee_store', local_id, local_id IN (SELECT local_id FROM locales) FROM empleados
    UNION ALL
    SELECT 'order_customer', correo, correo IN (SELECT correo FROM usuarios) FROM pedidos
    UNION ALL
    SELECT 'manager_account', gerente.correo, gerente.correo IN (SELECT correo FROM usuarios)
    FROM locales
    UNION ALL
    SELECT 'history_order', pedido_id, pedido_id IN (SELECT pedido_id FROM pedidos)
    FROM historial_estados
    UNION ALL
    SELECT 'line_product', to_json(local_id) || producto_id, productos.local_id IS NOT NULL
    FROM order_lines LEFT JOIN productos USING (local_id, producto_id)
), links (link) AS (
    VALUES ('order_store'), ('product_store'), ('employee_store'), ('order_customer'),
           ('manager_account'), ('history_order'), ('line_product')
)
SELECT link, count(refs.link) AS checked, count(refs.link) - count(reference) AS null_refs,
       count(reference) FILTER (NOT found) AS dangling,
       count(DISTINCT reference) FILTER (NOT found) AS dangling_values
FROM links LEFT JOIN refs USING (link)
GROUP BY ALL
