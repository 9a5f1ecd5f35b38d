-- uses: fact_delivery_item
SELECT plant, customer_id, material_group, delivery_type, items, late_items, 100.0::DOUBLE * late_items / items AS late_pct,
       (late_items::DOUBLE / items) / (late::DOUBLE / every) AS ratio
FROM (
    SELECT plant, customer_id, material_group, delivery_type, count(*) AS items, count(*) FILTER (WHERE NOT is_on_time) AS late_items,
           grouping(plant) AS p, grouping(customer_id) AS c, grouping(material_group) AS m, grouping(delivery_type) AS t
    FROM (SELECT f.*, MATKL AS material_group FROM fact_delivery_item f LEFT JOIN mara ON MATNR = material_id WHERE is_on_time IS NOT NULL)
    GROUP BY CUBE (plant, customer_id, material_group, delivery_type)
), (SELECT count(*) AS every, count(*) FILTER (WHERE NOT is_on_time) AS late FROM fact_delivery_item WHERE is_on_time IS NOT NULL)
WHERE p + c + m + t < 4 AND (p = 1 OR plant IS NOT NULL) AND (c = 1 OR customer_id IS NOT NULL) AND (m = 1 OR material_group IS NOT NULL)
  AND (t = 1 OR delivery_type IS NOT NULL) AND items >= 30 AND late > 0 AND 2 * late_items::HUGEINT * every >= 3 * items::HUGEINT * late
