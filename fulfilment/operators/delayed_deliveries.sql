-- uses: fact_delivery_item
SELECT delivery_id, delivery_item_id, business_unit, customer_id, planned_delivery_date, actual_delivery_date,
       delivery_status, days_late
FROM (
    SELECT *, CAST(date_diff('day', planned_delivery_date, coalesce(actual_delivery_date, DATE '2025-07-04')) AS INTEGER)
              AS days_late
    FROM fact_delivery_item
    WHERE planned_delivery_date IS NOT NULL AND delivery_status IN ('delivered', 'in_transit')
)
WHERE days_late > 1
ORDER BY days_late DESC, delivery_id, delivery_item_id
LIMIT 100
