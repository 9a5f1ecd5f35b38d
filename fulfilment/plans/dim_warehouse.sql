SELECT d.plant, d.storage_location, p.BUSINESS_UNIT AS business_unit
FROM (SELECT DISTINCT WERKS AS plant, LGORT AS storage_location FROM mard) d
LEFT JOIN plant_business_unit p ON p.WERKS = d.plant
