WITH stage_of (estado, stage_no) AS (
    VALUES ('procesando', 0), ('en_preparacion', 1), ('cocina_completa', 2), ('cocinando', 2),
           ('empaquetando', 3), ('empacando', 3), ('pedido_en_camino', 4), ('enviando', 4),
           ('entrega_delivery', 5), ('recibido', 6)
), furthest AS (
    SELECT pedido_id, max(stage_no) AS highest
    FROM historial_estados JOIN stage_of USING (estado)
    WHERE empleado IS DISTINCT FROM 'SYSTEM_RETRY'
    GROUP BY ALL
), counted AS (
    SELECT local_id, stage_no, count(*) FILTER (highest >= stage_no) AS reached,
           count(*) FILTER (highest = stage_no) AS stopped
    FROM furthest JOIN pedidos USING (pedido_id), (SELECT DISTINCT stage_no FROM stage_of)
    GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached) OVER by_stage, 0) AS conversion
FROM counted
WINDOW by_stage AS (PARTITION BY local_id ORDER BY stage_no)
