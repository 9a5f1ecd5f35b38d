-- uses: dedup_delivery_items
SELECT l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id, count(*) AS items,
       count(DISTINCT i.VBELN) AS deliveries, CAST(sum(i.LFIMG) AS BIGINT) AS delivered_quantity,
       max(l.KWMENG) AS order_quantity
FROM dedup_delivery_items i
JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
GROUP BY l.VBELN, l.POSNR
HAVING count(*) >= 2
