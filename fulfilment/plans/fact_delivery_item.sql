-- uses: dedup_delivery_items
SELECT
    i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
    l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id,
    o.KUNNR AS customer_id, i.MATNR AS material_id, m.MAKTX AS material_description,
    i.WERKS AS plant, i.LGORT AS storage_location,
    coalesce(t.DESCRIPTION, h.LFART) AS delivery_type,
    o.ERDAT AS order_date, h.LFDAT AS planned_delivery_date, h.WADAT_IST AS actual_delivery_date,
    CAST(l.KWMENG AS DECIMAL(13,3)) AS order_quantity,
    CAST(i.LFIMG AS DECIMAL(13,3)) AS delivered_quantity,
    CAST(date_diff('day', o.ERDAT, h.WADAT_IST) AS INTEGER) AS lead_time_days,
    CAST(h.WADAT_IST AS TIMESTAMP) <= CAST(h.LFDAT AS TIMESTAMP) + INTERVAL 24 HOUR AS is_on_time,
    i.LFIMG >= l.KWMENG AS is_in_full,
    (CAST(h.WADAT_IST AS TIMESTAMP) <= CAST(h.LFDAT AS TIMESTAMP) + INTERVAL 24 HOUR) AND (i.LFIMG >= l.KWMENG) AS is_otif,
    p.BUSINESS_UNIT AS business_unit,
    CASE WHEN h.VBELN IS NULL THEN 'unknown' WHEN h.WADAT_IST IS NULL THEN 'in_transit' ELSE 'delivered' END
        AS delivery_status
FROM dedup_delivery_items i
LEFT JOIN likp h ON h.VBELN = i.VBELN
LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
LEFT JOIN vbak o ON o.VBELN = l.VBELN
LEFT JOIN mara m ON m.MATNR = i.MATNR
LEFT JOIN delivery_type_decode t ON t.LFART = h.LFART
LEFT JOIN plant_business_unit p ON p.WERKS = i.WERKS
