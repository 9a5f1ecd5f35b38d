-- uses: fact_delivery_item
WITH weekly AS (
    SELECT business_unit, week_start, eligible_items, otif_items, CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(otif_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS otif_pct
    FROM (
        SELECT business_unit, CAST(date_trunc('week', actual_delivery_date) AS DATE) AS week_start,
               count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL)) AS eligible_items,
               count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_otif) AS otif_items
        FROM fact_delivery_item
        WHERE actual_delivery_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT w.business_unit, w.week_start, w.eligible_items, w.otif_items, w.otif_pct,
       w.otif_pct - p.otif_pct AS otif_pct_change
FROM weekly w
LEFT JOIN weekly p
  ON p.business_unit IS NOT DISTINCT FROM w.business_unit
 AND p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)
