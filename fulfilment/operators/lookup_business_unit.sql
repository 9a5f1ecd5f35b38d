-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id, i.WERKS AS plant, p.BUSINESS_UNIT AS business_unit
FROM dedup_delivery_items i
LEFT JOIN plant_business_unit p ON p.WERKS = i.WERKS
