-- uses: open_order_lines
SELECT sales_order_id, sales_order_item_id, customer_id, order_date, material_id, plant, order_quantity,
       CAST(greatest(0, least(wanted, coalesce(stock, 0) - before)) AS BIGINT) AS allocated_quantity
FROM (
    SELECT *, greatest(coalesce(order_quantity, 0), 0) AS wanted,
           coalesce(sum(greatest(coalesce(order_quantity, 0), 0)) OVER (
               PARTITION BY material_id, plant ORDER BY order_date NULLS LAST, sales_order_id, sales_order_item_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM open_order_lines
) LEFT JOIN (SELECT MATNR, WERKS, sum(LABST) AS stock FROM mard GROUP BY ALL) ON MATNR = material_id AND WERKS = plant
