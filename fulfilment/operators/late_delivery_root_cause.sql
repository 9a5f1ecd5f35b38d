-- uses: fact_delivery_item
WITH limits AS (
    SELECT f.*, f.order_date + c.PLIFZ + 1 AS latest
    FROM fact_delivery_item f LEFT JOIN marc c ON c.MATNR = f.material_id AND c.WERKS = f.plant
    WHERE f.delivery_status = 'delivered'
)
SELECT business_unit,
       CASE WHEN latest IS NULL THEN 'no_standard' WHEN actual_delivery_date <= latest THEN 'tight_plan'
            WHEN planned_delivery_date IS NULL THEN 'no_plan' WHEN planned_delivery_date <= latest THEN 'goods_issue'
            WHEN is_on_time THEN 'planning' ELSE 'both' END AS cause,
       count(*) AS items, avg(date_diff('day', latest, actual_delivery_date)) AS mean_days_over
FROM limits
WHERE NOT is_on_time OR actual_delivery_date > latest
GROUP BY ALL
