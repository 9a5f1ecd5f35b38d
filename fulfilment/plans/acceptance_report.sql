-- uses: fact_delivery_item, dq_exceptions
WITH items AS (
    SELECT f.*, p.BUSINESS_UNIT AS unit,
           EXISTS (SELECT 1 FROM dq_exceptions e WHERE e.delivery_id = f.delivery_id
                   AND e.delivery_item_id = f.delivery_item_id AND e.reason = 'MISSING_PLANNED_DATE') AS no_plan,
           EXISTS (SELECT 1 FROM dq_exceptions e WHERE e.delivery_id = f.delivery_id
                   AND e.delivery_item_id = f.delivery_item_id AND e.reason = 'ORPHAN_ORDER_LINE') AS orphan
    FROM fact_delivery_item f LEFT JOIN plant_business_unit p ON p.WERKS = f.plant
),
checks AS (
    SELECT 1 AS case_id, actual_delivery_date = planned_delivery_date AND delivered_quantity = order_quantity AS applies,
           is_on_time AND is_in_full AND is_otif AS holds FROM items
    UNION ALL SELECT 2, actual_delivery_date > planned_delivery_date + 1, NOT is_on_time AND NOT is_otif FROM items
    UNION ALL SELECT 4, actual_delivery_date = planned_delivery_date + 1, is_on_time FROM items
    UNION ALL SELECT 5, delivered_quantity < order_quantity, NOT is_in_full AND NOT is_otif FROM items
    UNION ALL SELECT 6, delivered_quantity > order_quantity, is_in_full FROM items
    UNION ALL SELECT 7, planned_delivery_date IS NULL AND delivery_status <> 'unknown', is_on_time IS NULL AND no_plan FROM items
    UNION ALL SELECT 8, actual_delivery_date IS NULL AND delivery_status <> 'unknown',
                     delivery_status = 'in_transit' AND is_on_time IS NULL FROM items
    UNION ALL SELECT 9, order_date IS NOT NULL AND actual_delivery_date IS NOT NULL,
                     lead_time_days = date_diff('day', order_date, actual_delivery_date) FROM items
    UNION ALL SELECT 10, unit IS NOT NULL, business_unit = unit FROM items
    UNION ALL SELECT 14, true, (SELECT count(*) FROM fact_delivery_item f WHERE f.delivery_id = k.VBELN AND f.delivery_item_id = k.POSNR) = 1
              FROM (SELECT VBELN, POSNR FROM lips GROUP BY ALL HAVING count(*) > 1) k
    UNION ALL SELECT 15, sales_order_id IS NULL, orphan FROM items
),
counts AS (
    SELECT case_id, count(*) FILTER (WHERE applies) AS items_in_scope,
           count(*) FILTER (WHERE applies AND holds IS NOT TRUE) AS items_failed
    FROM checks GROUP BY case_id
)
SELECT *, CASE WHEN items_in_scope = 0 THEN 'not_tested' WHEN items_failed > 0 THEN 'failed' ELSE 'passed' END AS status
FROM counts
