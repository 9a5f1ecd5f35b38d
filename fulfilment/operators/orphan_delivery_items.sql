-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id, i.VGBEL AS referenced_order_id,
       i.VGPOS AS referenced_order_item_id,
       EXISTS (SELECT 1 FROM vbap o WHERE o.VBELN = i.VGBEL) AS order_exists
FROM dedup_delivery_items i
WHERE NOT EXISTS (SELECT 1 FROM vbap l WHERE l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS)
