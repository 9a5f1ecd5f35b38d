-- uses: dim_warehouse
SELECT d.*
FROM dim_warehouse d
WHERE d.business_unit IN (
    SELECT business_unit FROM access_grants
    WHERE role IN ('corvid_analyst') AND business_unit IS NOT NULL AND plant IS NULL AND storage_location IS NULL
)
