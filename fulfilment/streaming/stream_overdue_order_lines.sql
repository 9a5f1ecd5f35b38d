SELECT l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id, o.ERDAT AS order_date, o.ERDAT + 10 AS due_date, l.MATNR AS material_id,
       l.WERKS AS plant, l.KWMENG AS order_quantity
FROM vbap l JOIN vbak o USING (VBELN)
WHERE o.ERDAT + 10 < DATE '2025-07-04' AND NOT EXISTS (
    SELECT 1 FROM lips i JOIN likp h USING (VBELN) WHERE i.VGBEL = l.VBELN AND i.VGPOS = l.POSNR AND h.WADAT_IST <= o.ERDAT + 10)
