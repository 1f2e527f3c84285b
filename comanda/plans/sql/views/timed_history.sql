-- The history with both times read from ISO text, as UTC.
SELECT
    pedido_id, estado_id, estado, empleado, details,
    CASE WHEN regexp_full_match(hora_inicio, iso.form) THEN try_cast(
        hora_inicio || CASE WHEN regexp_matches(hora_inicio, iso.zone) THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    ) AT TIME ZONE 'UTC' END AS hora_inicio,
    CASE WHEN regexp_full_match(hora_fin, iso.form) THEN try_cast(
        hora_fin || CASE WHEN regexp_matches(hora_fin, iso.zone) THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    ) AT TIME ZONE 'UTC' END AS hora_fin
FROM historial_estados, (
    SELECT '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?' AS form,
           '(Z|[+-]\d\d:\d\d)$' AS zone
) AS iso
