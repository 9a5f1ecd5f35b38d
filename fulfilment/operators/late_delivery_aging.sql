-- uses: fact_delivery_item
SELECT business_unit, bucket, count(*) AS items, CAST(sum(delivered_quantity) AS DECIMAL(23,3)) AS quantity
FROM (
    SELECT *,
           CASE WHEN d < 0 THEN 'early' WHEN d <= 1 THEN 'on_time' WHEN d <= 3 THEN 'late_2_3'
                WHEN d <= 7 THEN 'late_4_7' WHEN d <= 14 THEN 'late_8_14' ELSE 'late_15_plus' END AS bucket
    FROM (SELECT *, date_diff('day', planned_delivery_date, actual_delivery_date) AS d FROM fact_delivery_item)
    WHERE delivery_status = 'delivered' AND planned_delivery_date IS NOT NULL
)
GROUP BY business_unit, bucket
