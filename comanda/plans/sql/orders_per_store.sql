SELECT local_id, count(*) AS total_pedidos
FROM pedidos
GROUP BY ALL
ORDER BY total_pedidos DESC, local_id
