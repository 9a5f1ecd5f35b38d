-- uses: silver_delivery_items
SELECT delivery_id, delivery_item_id, order_date, actual_delivery_date,
       CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS lead_time_days
FROM silver_delivery_items
