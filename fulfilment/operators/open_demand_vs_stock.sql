-- uses: open_order_lines
WITH demand AS (
    SELECT material_id, plant, count(*) AS open_lines, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS open_quantity
    FROM open_order_lines
    GROUP BY ALL
),
stock AS (
    SELECT MATNR, WERKS, CAST(sum(LABST) AS BIGINT) AS stock FROM mard GROUP BY ALL
)
SELECT d.material_id, d.plant, d.open_lines, d.open_quantity,
       CAST(coalesce(s.stock, 0) AS BIGINT) AS stock_on_hand,
       CAST(greatest(d.open_quantity - coalesce(s.stock, 0), 0) AS BIGINT) AS shortfall
FROM demand d
LEFT JOIN stock s ON s.MATNR = d.material_id AND s.WERKS = d.plant
