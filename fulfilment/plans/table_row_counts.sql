SELECT 'vbak' AS table_name, count(*) AS row_count FROM vbak
UNION ALL SELECT 'vbap', count(*) FROM vbap
UNION ALL SELECT 'likp', count(*) FROM likp
UNION ALL SELECT 'lips', count(*) FROM lips
UNION ALL SELECT 'mara', count(*) FROM mara
UNION ALL SELECT 'mard', count(*) FROM mard
UNION ALL SELECT 'plant_business_unit', count(*) FROM plant_business_unit
UNION ALL SELECT 'delivery_type_decode', count(*) FROM delivery_type_decode
UNION ALL SELECT 'access_grants', count(*) FROM access_grants
