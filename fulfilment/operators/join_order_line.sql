-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
       l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id, l.KWMENG AS order_quantity
FROM dedup_delivery_items i
LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
