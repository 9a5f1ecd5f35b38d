WITH moved AS (
    SELECT MATNR, WERKS, LGORT, sum(coalesce(MENGE, 0)) AS q
    FROM (SELECT DISTINCT ON (MOVE_ID) * FROM matdoc)
    GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(r.MATNR, m.MATNR) AS material_id, coalesce(r.WERKS, m.WERKS) AS plant,
           coalesce(r.LGORT, m.LGORT) AS storage_location,
           CAST(CASE WHEN r.MATNR IS NULL THEN 0 ELSE r.LABST END AS BIGINT) AS recorded_stock,
           CAST(coalesce(m.q, 0) AS BIGINT) AS movement_stock
    FROM mard r FULL JOIN moved m ON m.MATNR = r.MATNR AND m.WERKS = r.WERKS AND m.LGORT = r.LGORT
)
SELECT *, recorded_stock - movement_stock AS difference
FROM both_sides
WHERE recorded_stock IS DISTINCT FROM movement_stock
