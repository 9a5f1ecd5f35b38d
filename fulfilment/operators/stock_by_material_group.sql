SELECT p.BUSINESS_UNIT AS business_unit, m.MATKL AS material_group,
       count(DISTINCT s.MATNR) AS materials, CAST(sum(s.LABST) AS BIGINT) AS stock_on_hand
FROM mard s
LEFT JOIN mara m ON m.MATNR = s.MATNR
LEFT JOIN plant_business_unit p ON p.WERKS = s.WERKS
GROUP BY ALL
