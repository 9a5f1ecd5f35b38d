SELECT s.plant, s.storage_location, p.BUSINESS_UNIT AS business_unit, s.stock_rows, s.materials, s.stock_on_hand
FROM (
    SELECT WERKS AS plant, LGORT AS storage_location, count(*) AS stock_rows, count(DISTINCT MATNR) AS materials,
           CAST(sum(LABST) AS BIGINT) AS stock_on_hand
    FROM mard
    GROUP BY ALL
) s
LEFT JOIN plant_business_unit p ON p.WERKS = s.plant
