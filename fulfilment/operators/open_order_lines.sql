SELECT l.VBELN AS sales_order_id, l.POSNR AS sales_order_item_id, l.MATNR AS material_id, l.WERKS AS plant,
       l.KWMENG AS order_quantity, o.KUNNR AS customer_id, o.ERDAT AS order_date
FROM vbap l
LEFT JOIN vbak o ON o.VBELN = l.VBELN
WHERE NOT EXISTS (SELECT 1 FROM lips i WHERE i.VGBEL = l.VBELN AND i.VGPOS = l.POSNR)
