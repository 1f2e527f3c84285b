WITH stages AS (
    SELECT local_id, pedido_id, estado_id, visit.estado, epoch_us(hora_inicio) AS began,
           epoch_us(hora_fin) - epoch_us(hora_inicio) AS micros,
           row_number() OVER in_order AS stage_no,
           (epoch_us(created_at) + sum(micros) OVER in_order)::BIGINT AS laid_until
    FROM timed_history AS visit JOIN timed_orders USING (pedido_id)
    WHERE hora_fin >= hora_inicio AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY local_id, pedido_id ORDER BY hora_inicio, estado_id)
)
SELECT local_id, pedido_id, estado_id, stage_no, estado,
       make_timestamp(laid_until - micros) AS stage_start,
       make_timestamp(laid_until) AS stage_end,
       began - (laid_until - micros) AS drift_micros
FROM stages
