-- uses: dedup_delivery_items
SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
       h.LFDAT AS planned_delivery_date, h.WADAT_IST AS actual_delivery_date,
       CAST(h.WADAT_IST AS TIMESTAMP) <= CAST(h.LFDAT AS TIMESTAMP) + INTERVAL 24 HOUR AS is_on_time
FROM dedup_delivery_items i
LEFT JOIN likp h ON h.VBELN = i.VBELN
