-- The orders with their creation time read from ISO text, as UTC.
SELECT
    local_id, pedido_id, correo, productos, costo, direccion, estado,
    CASE WHEN regexp_full_match(created_at, iso.form) THEN try_cast(
        created_at || CASE WHEN regexp_matches(created_at, iso.zone) THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    ) AT TIME ZONE 'UTC' END AS created_at
FROM pedidos, (
    SELECT '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?' AS form,
           '(Z|[+-]\d\d:\d\d)$' AS zone
) AS iso
