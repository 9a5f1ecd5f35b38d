-- uses: fact_delivery_item
SELECT sales_order_id, sales_order_item_id,
       max(order_quantity) AS order_quantity,
       CAST(sum(delivered_quantity) AS DECIMAL(23,3)) AS delivered_quantity,
       count(*) AS items,
       CAST(sum(delivered_quantity) AS DECIMAL(23,3)) >= max(order_quantity) AS is_in_full,
       CASE WHEN count(*) FILTER (WHERE NOT is_on_time) > 0 THEN false
            WHEN count(*) FILTER (WHERE is_on_time IS NULL) > 0 THEN NULL
            ELSE true END AS is_on_time,
       max(actual_delivery_date) AS last_actual_date
FROM fact_delivery_item
WHERE delivery_status = 'delivered' AND sales_order_id IS NOT NULL
GROUP BY sales_order_id, sales_order_item_id
