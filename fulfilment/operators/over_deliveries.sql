-- uses: fact_delivery_item
SELECT delivery_id, delivery_item_id, business_unit, order_quantity, delivered_quantity,
       CAST(delivered_quantity - order_quantity AS DECIMAL(14,3)) AS excess
FROM fact_delivery_item
WHERE delivered_quantity > order_quantity
