SELECT MATNR AS material_id, MAKTX AS material_description, MATKL AS material_group FROM mara
