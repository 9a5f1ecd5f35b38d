-- uses: dedup_delivery_items
SELECT
    i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
    l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id,
    i.MATNR AS material_id, i.WERKS AS plant, i.LGORT AS storage_location, i.LFIMG AS delivered_quantity,
    h.LFART AS delivery_type_code, h.LFDAT AS planned_delivery_date, h.WADAT_IST AS actual_delivery_date,
    l.KWMENG AS order_quantity, o.KUNNR AS customer_id, o.ERDAT AS order_date
FROM dedup_delivery_items i
LEFT JOIN likp h ON h.VBELN = i.VBELN
LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
LEFT JOIN vbak o ON o.VBELN = l.VBELN
