-- uses: fact_delivery_item
SELECT business_unit, plant, count(*) AS items,
       CAST(sum(delivered_quantity) AS DECIMAL(23,3)) AS quantity,
       min(planned_delivery_date) AS oldest_planned_date,
       count(*) FILTER (WHERE planned_delivery_date + INTERVAL 1 DAY < DATE '2025-07-04') AS overdue_items
FROM fact_delivery_item
WHERE delivery_status = 'in_transit'
GROUP BY business_unit, plant
