-- uses: dedup_delivery_items
SELECT i.*, h.LFART, h.LFDAT, h.WADAT_IST
FROM dedup_delivery_items i
LEFT JOIN likp h ON h.VBELN = i.VBELN
