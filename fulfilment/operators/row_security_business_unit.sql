-- uses: fact_delivery_item
SELECT f.*
FROM fact_delivery_item f
WHERE f.business_unit IN (
    SELECT business_unit FROM access_grants
    WHERE role IN ('aster_analyst') AND business_unit IS NOT NULL AND plant IS NULL AND storage_location IS NULL
)
