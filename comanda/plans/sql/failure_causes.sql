WITH visits AS (
    SELECT *, lag(estado) OVER (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id) AS failed_in
    FROM timed_history
    WHERE hora_inicio IS NOT NULL AND empleado IS DISTINCT FROM 'SYSTEM_RETRY'
), failures AS (
    SELECT pedido_id, failed_in, json_extract(try_cast(details AS JSON), '$.error') AS logged
    FROM visits
    WHERE estado = 'fallido'
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id) = 1
)
SELECT local_id, failed_in, CASE json_type(logged) WHEN 'VARCHAR' THEN logged ->> '$' END AS error,
       count(*) AS failed_orders, sum(coalesce(costo, 0)) AS lost_costo
FROM failures JOIN pedidos USING (pedido_id)
GROUP BY ALL
