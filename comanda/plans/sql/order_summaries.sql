WITH labels (state, label) AS (
    VALUES ('', 'Pendiente'), ('pendiente', 'Pendiente'), ('en_preparacion', 'En Preparación'),
           ('en_cocina', 'En Cocina'), ('empaquetado', 'Empaquetado'),
           ('en_delivery', 'En Delivery'), ('entregado', 'Entregado'), ('cancelado', 'Cancelado')
), aged AS (
    SELECT *, date_sub('minute', created_at, TIMESTAMP '2025-05-26') AS minutes FROM timed_orders
)
SELECT local_id, pedido_id, coalesce(label, shown.state) AS label,
       coalesce('$' || nullif(aged.costo, 0), 'N/A') AS total,
       list_aggregate([
           coalesce(nullif(line.nombre, ''), 'Producto')
               || ' (x' || coalesce(nullif(line.cantidad, 0), 1) || ')'
           FOR line IN productos[1:3]
       ], 'string_agg', '; ') AS first_lines,
       greatest(len(productos) - 3, 0)::INT AS more_lines,
       CASE WHEN minutes >= 1440 THEN 'days' WHEN minutes >= 60 THEN 'hours'
            WHEN minutes >= 1 THEN 'minutes' WHEN minutes < 1 THEN 'now' END AS age_unit,
       CASE age_unit WHEN 'days' THEN minutes // 1440 WHEN 'hours' THEN minutes // 60
                     WHEN 'minutes' THEN minutes WHEN 'now' THEN 0 END AS age
FROM aged
JOIN dashboard_orders AS shown USING (local_id, pedido_id)
LEFT JOIN labels ON labels.state = coalesce(shown.state, '')
