-- uses: fact_delivery_item
SELECT r.role, f.business_unit, count(*) AS total_items,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM access_grants g
           WHERE g.role = r.role AND g.business_unit = f.business_unit
             AND (g.plant IS NULL OR g.plant = f.plant)
             AND (g.storage_location IS NULL OR g.storage_location = f.storage_location)
       )) AS visible_items
FROM fact_delivery_item f CROSS JOIN (SELECT DISTINCT role FROM access_grants) r
GROUP BY ALL
