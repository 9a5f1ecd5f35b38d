-- uses: dedup_delivery_items
SELECT delivery_id, delivery_item_id, is_on_time, is_in_full, is_on_time AND is_in_full AS is_otif
FROM (
    SELECT i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
           CAST(h.WADAT_IST AS TIMESTAMP) <= CAST(h.LFDAT AS TIMESTAMP) + INTERVAL 24 HOUR AS is_on_time,
           i.LFIMG >= l.KWMENG AS is_in_full
    FROM dedup_delivery_items i
    LEFT JOIN likp h ON h.VBELN = i.VBELN
    LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
)
