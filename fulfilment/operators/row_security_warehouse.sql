-- uses: fact_delivery_item
SELECT f.*
FROM fact_delivery_item f
WHERE EXISTS (
    SELECT 1 FROM access_grants g
    WHERE g.role IN ('site_lead_2100', 'cs_manager') AND g.business_unit = f.business_unit
      AND (g.plant IS NULL OR g.plant = f.plant)
      AND (g.storage_location IS NULL OR g.storage_location = f.storage_location)
)
