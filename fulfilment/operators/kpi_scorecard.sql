-- uses: fact_delivery_item
WITH items AS (
    SELECT *, CAST(date_trunc('month', actual_delivery_date) AS DATE) AS month
    FROM fact_delivery_item
    WHERE actual_delivery_date IS NOT NULL
),
item_roll AS (
    SELECT business_unit, month, CAST(GROUPING(business_unit, month) AS INTEGER) AS grouping_level,
           count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL)) AS eligible_items,
           count(*) FILTER (WHERE (is_on_time IS NOT NULL AND is_in_full IS NOT NULL) AND is_otif) AS otif_items,
           count(lead_time_days) AS lead_time_items,
           avg(lead_time_days) AS lead_time_avg
    FROM items
    GROUP BY ROLLUP (business_unit, month)
),
counted AS (
    SELECT *,
           row_number() OVER (PARTITION BY sales_order_id, sales_order_item_id
                              ORDER BY actual_delivery_date DESC, delivery_id DESC, delivery_item_id DESC) AS latest
    FROM items
    WHERE delivery_status = 'delivered' AND sales_order_id IS NOT NULL
      AND order_quantity IS NOT NULL AND delivered_quantity IS NOT NULL
),
lines AS (
    SELECT sales_order_id, sales_order_item_id,
           max(business_unit) FILTER (WHERE latest = 1) AS business_unit,
           max(month) FILTER (WHERE latest = 1) AS month,
           sum(delivered_quantity) AS delivered, max(order_quantity) AS ordered
    FROM counted
    GROUP BY sales_order_id, sales_order_item_id
),
line_roll AS (
    SELECT business_unit, month, CAST(GROUPING(business_unit, month) AS INTEGER) AS grouping_level,
           CAST(sum(least(delivered, ordered)) AS DECIMAL(23,3)) AS filled_quantity,
           CAST(sum(ordered) AS DECIMAL(23,3)) AS ordered_quantity
    FROM lines
    GROUP BY ROLLUP (business_unit, month)
)
SELECT i.business_unit, i.month, i.grouping_level, i.eligible_items, i.otif_items,
       CASE WHEN i.eligible_items = 0 THEN NULL ELSE CAST(i.otif_items AS DOUBLE) * 100.0 / CAST(i.eligible_items AS DOUBLE) END AS otif_pct,
       i.lead_time_items, i.lead_time_avg, l.filled_quantity, l.ordered_quantity,
       CASE WHEN l.ordered_quantity = 0 THEN NULL
            ELSE CAST(l.filled_quantity AS DOUBLE) / CAST(l.ordered_quantity AS DOUBLE) END AS fill_rate
FROM item_roll i
LEFT JOIN line_roll l
  ON i.business_unit IS NOT DISTINCT FROM l.business_unit
 AND i.month IS NOT DISTINCT FROM l.month
 AND i.grouping_level = l.grouping_level
