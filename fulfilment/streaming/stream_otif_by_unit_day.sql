-- uses: fact_delivery_item
SELECT business_unit, actual_delivery_date, eligible_items, otif_items, CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(otif_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS otif_pct
FROM (
    SELECT business_unit, actual_delivery_date,
           count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL)) AS eligible_items,
           count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_otif) AS otif_items
    FROM fact_delivery_item
    WHERE actual_delivery_date IS NOT NULL
    GROUP BY ALL
)
