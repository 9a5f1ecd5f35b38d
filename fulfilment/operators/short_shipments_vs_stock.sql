-- uses: fact_delivery_item
WITH moves AS (SELECT DISTINCT ON (MOVE_ID) * FROM matdoc),
short AS (
    SELECT f.*, (
        SELECT CAST(sum(coalesce(m.MENGE, 0)) AS BIGINT) FROM moves m
        WHERE m.MATNR = f.material_id AND m.WERKS = f.plant AND m.LGORT = f.storage_location
          AND m.BUDAT < f.actual_delivery_date
    ) AS stock_before
    FROM fact_delivery_item f
    WHERE f.delivery_status = 'delivered' AND NOT f.is_in_full
)
SELECT delivery_id, delivery_item_id, business_unit, material_id, plant, storage_location, actual_delivery_date,
       order_quantity - delivered_quantity AS missing_quantity, stock_before,
       CASE WHEN stock_before IS NULL THEN 'no_record' WHEN stock_before >= order_quantity THEN 'stock_available'
            ELSE 'stock_short' END AS cause
FROM short
