-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id, i.MATNR AS material_id, i.WERKS AS plant,
       i.LGORT AS storage_location
FROM dedup_delivery_items i
WHERE i.MATNR IS NOT NULL AND i.WERKS IS NOT NULL AND i.LGORT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mard s WHERE s.MATNR = i.MATNR AND s.WERKS = i.WERKS AND s.LGORT = i.LGORT)
