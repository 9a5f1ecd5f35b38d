SELECT s.MATNR AS material_id, s.WERKS AS plant, s.LGORT AS storage_location, s.LABST AS stock_on_hand
FROM mard s
WHERE NOT EXISTS (SELECT 1 FROM mara m WHERE m.MATNR = s.MATNR)
