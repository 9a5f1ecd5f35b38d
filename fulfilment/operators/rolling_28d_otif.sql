-- uses: fact_delivery_item
WITH daily AS (
    SELECT business_unit, actual_delivery_date AS day, count(*) AS e, count(*) FILTER (WHERE is_otif) AS o
    FROM fact_delivery_item
    WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND actual_delivery_date IS NOT NULL
    GROUP BY ALL
),
rolled AS (
    SELECT business_unit, day,
           sum(e) OVER w AS eligible_items,
           sum(o) OVER w AS otif_items
    FROM daily
    WINDOW w AS (PARTITION BY business_unit ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
)
SELECT business_unit, day, CAST(eligible_items AS BIGINT) AS eligible_items, CAST(otif_items AS BIGINT) AS otif_items,
       CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(otif_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS otif_pct
FROM rolled
