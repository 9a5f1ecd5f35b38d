-- uses: fact_delivery_item
WITH counted AS (
    SELECT *,
           row_number() OVER (PARTITION BY sales_order_id, sales_order_item_id
                              ORDER BY actual_delivery_date DESC, delivery_id DESC, delivery_item_id DESC) AS latest
    FROM fact_delivery_item
    WHERE delivery_status = 'delivered' AND sales_order_id IS NOT NULL
      AND order_quantity IS NOT NULL AND delivered_quantity IS NOT NULL
),
lines AS (
    SELECT sales_order_id, sales_order_item_id,
           max(business_unit) FILTER (WHERE latest = 1) AS business_unit, sum(delivered_quantity) AS delivered, max(order_quantity) AS ordered
    FROM counted
    GROUP BY sales_order_id, sales_order_item_id
)
SELECT business_unit, count(*) AS lines,
       CAST(sum(least(delivered, ordered)) AS DECIMAL(23,3)) AS filled_quantity,
       CAST(sum(ordered) AS DECIMAL(23,3)) AS ordered_quantity,
       CASE WHEN sum(ordered) = 0 THEN NULL
            ELSE CAST(sum(least(delivered, ordered)) AS DOUBLE) / CAST(sum(ordered) AS DOUBLE) END AS fill_rate
FROM lines
GROUP BY business_unit
