-- uses: fact_delivery_item
SELECT eligible_items, on_time_items, in_full_items, otif_items,
       CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(on_time_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS on_time_pct,
       CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(in_full_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS in_full_pct,
       CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(otif_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS otif_pct
FROM (
    SELECT count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL)) AS eligible_items,
        count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_on_time) AS on_time_items,
        count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_in_full) AS in_full_items,
        count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_otif) AS otif_items
    FROM fact_delivery_item
)
