-- uses: fact_delivery_item
WITH per AS (
    SELECT customer_id, eligible_items, otif_items, CASE WHEN eligible_items = 0 THEN NULL ELSE CAST(otif_items AS DOUBLE) * 100.0 / CAST(eligible_items AS DOUBLE) END AS otif_pct
    FROM (
        SELECT customer_id,
               count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL)) AS eligible_items,
               count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_otif) AS otif_items
        FROM fact_delivery_item
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT CAST(row_number() OVER (ORDER BY otif_pct ASC NULLS LAST, customer_id ASC) AS INTEGER) AS rank,
       customer_id, eligible_items, otif_items, otif_pct
FROM per
WHERE eligible_items >= 50
ORDER BY rank
LIMIT 20
