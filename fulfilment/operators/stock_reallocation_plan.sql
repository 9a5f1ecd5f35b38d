-- uses: open_order_lines
WITH balance AS (
    SELECT material_id, plant, sum(q) AS over
    FROM (
        SELECT material_id, plant, -coalesce(order_quantity, 0) AS q FROM open_order_lines
        UNION ALL SELECT MATNR, WERKS, coalesce(LABST, 0) FROM mard
    )
    WHERE material_id IS NOT NULL AND plant IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT material_id, plant, over > 0 AS sends, abs(over) AS size,
           sum(abs(over)) OVER (PARTITION BY material_id, over > 0 ORDER BY abs(over) DESC, plant
                                ROWS UNBOUNDED PRECEDING) AS stop
    FROM balance WHERE over <> 0
)
SELECT s.material_id, s.plant AS from_plant, r.plant AS to_plant,
       CAST(least(s.stop, r.stop) - greatest(s.stop - s.size, r.stop - r.size) AS BIGINT) AS quantity
FROM stretches s JOIN stretches r ON r.material_id = s.material_id AND s.sends AND NOT r.sends
WHERE least(s.stop, r.stop) > greatest(s.stop - s.size, r.stop - r.size)
