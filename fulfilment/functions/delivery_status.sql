-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
       CASE WHEN h.VBELN IS NULL THEN 'unknown' WHEN h.WADAT_IST IS NULL THEN 'in_transit' ELSE 'delivered' END
           AS delivery_status
FROM dedup_delivery_items i
LEFT JOIN likp h ON h.VBELN = i.VBELN
