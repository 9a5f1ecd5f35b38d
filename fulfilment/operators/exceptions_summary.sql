-- uses: dq_exceptions, fact_delivery_item
SELECT e.reason, f.business_unit, count(*) AS exception_rows,
       count(DISTINCT [e.delivery_id, e.delivery_item_id]) AS distinct_items
FROM dq_exceptions e
LEFT JOIN fact_delivery_item f ON f.delivery_id = e.delivery_id AND f.delivery_item_id = e.delivery_item_id
GROUP BY e.reason, f.business_unit
