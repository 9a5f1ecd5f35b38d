SELECT MATNR AS material_id, 'missing' AS issue FROM mara WHERE MAKTX IS NULL OR trim(MAKTX) = ''
UNION ALL
SELECT MATNR, 'untrimmed' FROM mara WHERE NOT (MAKTX IS NULL OR trim(MAKTX) = '') AND trim(MAKTX) <> MAKTX
UNION ALL
SELECT MATNR, 'too_long' FROM mara WHERE length(MAKTX) > 200
