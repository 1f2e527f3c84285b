WITH steps AS (
    SELECT local_id, visit.estado,
           unnest([hora_inicio, hora_fin]) AS moment, unnest([1, -1]) AS step
    FROM timed_history AS visit JOIN pedidos USING (pedido_id)
    WHERE visit.estado IS NOT NULL AND hora_fin > hora_inicio
), loads AS (
    SELECT local_id, estado, moment, count(*) FILTER (step = 1) AS opened,
           sum(sum(step)) OVER in_time AS open_visits,
           epoch_us(lead(moment) OVER in_time) - epoch_us(moment) AS lasts
    FROM steps
    GROUP BY local_id, estado, moment
    WINDOW in_time AS (PARTITION BY local_id, estado ORDER BY moment)
)
SELECT local_id, estado, sum(opened)::BIGINT AS intervals, max(open_visits)::BIGINT AS peak,
       first(moment ORDER BY open_visits DESC, moment) AS peak_at,
       sum(lasts) FILTER (open_visits > 0) / 1e6 AS busy_seconds
FROM loads
GROUP BY ALL
