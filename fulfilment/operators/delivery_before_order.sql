-- uses: fact_delivery_item
SELECT delivery_id, delivery_item_id, sales_order_id, order_date, actual_delivery_date, lead_time_days
FROM fact_delivery_item
WHERE lead_time_days < 0
