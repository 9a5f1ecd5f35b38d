-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
       l.KWMENG AS order_quantity, i.LFIMG AS delivered_quantity, i.LFIMG >= l.KWMENG AS is_in_full
FROM dedup_delivery_items i
LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
