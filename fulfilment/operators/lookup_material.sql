-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id, i.MATNR AS material_id, m.MAKTX AS material_description
FROM dedup_delivery_items i
LEFT JOIN mara m ON m.MATNR = i.MATNR
