-- uses: dedup_delivery_items
WITH checks AS (
    SELECT
        i.VBELN AS delivery_id, i.POSNR AS delivery_item_id,
        h.VBELN IS NOT NULL AS has_header, h.LFDAT,
        t.LFART IS NOT NULL AS type_known,
        l.VBELN IS NOT NULL AS matched,
        o.VBELN IS NOT NULL AS has_order_header,
        m.MATNR IS NOT NULL AS material_known,
        p.BUSINESS_UNIT IS NOT NULL AS unit_known
    FROM dedup_delivery_items i
    LEFT JOIN likp h ON h.VBELN = i.VBELN
    LEFT JOIN delivery_type_decode t ON t.LFART = h.LFART
    LEFT JOIN vbap l ON l.VBELN = i.VGBEL AND l.POSNR = i.VGPOS
    LEFT JOIN vbak o ON o.VBELN = l.VBELN
    LEFT JOIN mara m ON m.MATNR = i.MATNR
    LEFT JOIN plant_business_unit p ON p.WERKS = i.WERKS
)
SELECT delivery_id, delivery_item_id, 'MISSING_DELIVERY_HEADER' AS reason FROM checks WHERE NOT has_header
UNION ALL SELECT delivery_id, delivery_item_id, 'MISSING_PLANNED_DATE' FROM checks WHERE has_header AND LFDAT IS NULL
UNION ALL SELECT delivery_id, delivery_item_id, 'UNKNOWN_DELIVERY_TYPE' FROM checks WHERE has_header AND NOT type_known
UNION ALL SELECT delivery_id, delivery_item_id, 'ORPHAN_ORDER_LINE' FROM checks WHERE NOT matched
UNION ALL SELECT delivery_id, delivery_item_id, 'MISSING_ORDER_HEADER' FROM checks WHERE matched AND NOT has_order_header
UNION ALL SELECT delivery_id, delivery_item_id, 'UNKNOWN_MATERIAL' FROM checks WHERE NOT material_known
UNION ALL SELECT delivery_id, delivery_item_id, 'UNMAPPED_PLANT' FROM checks WHERE NOT unit_known
UNION ALL
SELECT VBELN, POSNR, 'DUPLICATE_ITEM'
FROM (SELECT VBELN, POSNR, row_number() OVER (PARTITION BY VBELN, POSNR) AS n FROM lips)
WHERE n > 1
