-- uses: fact_delivery_item, dim_material, dim_warehouse, dq_exceptions
SELECT 'fact_delivery_item' AS table_name, count(*) AS row_count FROM fact_delivery_item
UNION ALL SELECT 'dim_material', count(*) FROM dim_material
UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT 'dq_exceptions', count(*) FROM dq_exceptions
