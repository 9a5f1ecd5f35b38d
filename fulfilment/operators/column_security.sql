-- uses: fact_delivery_item
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS customer_id) FROM fact_delivery_item
