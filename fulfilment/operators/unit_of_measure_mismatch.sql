-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id, i.MEINS AS item_unit, l.MEINS AS order_unit
FROM dedup_delivery_items i
JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
WHERE i.MEINS IS DISTINCT FROM l.MEINS
