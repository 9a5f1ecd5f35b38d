-- uses: fact_delivery_item
SELECT business_unit, delivery_id, delivery_item_id, sha256('42:' || delivery_id || ':' || delivery_item_id) AS draw_number, planned_delivery_date,
       actual_delivery_date, order_quantity, delivered_quantity, is_on_time, is_in_full, is_otif
FROM fact_delivery_item
WHERE is_on_time IS NOT NULL AND is_in_full IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_unit ORDER BY sha256('42:' || delivery_id || ':' || delivery_item_id), delivery_id, delivery_item_id) <= 20
