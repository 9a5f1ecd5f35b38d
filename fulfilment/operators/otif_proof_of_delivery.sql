-- uses: fact_delivery_item
WITH compared AS (
    SELECT f.business_unit, f.is_in_full AND t.ISSUED_AT <= t.PLANNED_AT + INTERVAL 24 HOUR AS issue,
           f.is_in_full AND t.RECEIVED_AT <= t.PLANNED_AT + INTERVAL 24 HOUR AS receipt
    FROM fact_delivery_item f JOIN delivery_times t ON t.VBELN = f.delivery_id
    WHERE f.is_in_full IS NOT NULL AND t.PLANNED_AT IS NOT NULL AND t.ISSUED_AT IS NOT NULL AND t.RECEIVED_AT IS NOT NULL
)
SELECT business_unit, count(*) AS compared_items, count(*) FILTER (WHERE issue) AS issue_otif_items,
       count(*) FILTER (WHERE receipt) AS receipt_otif_items, count(*) FILTER (WHERE issue <> receipt) AS changed_items,
       100.0::DOUBLE * count(*) FILTER (WHERE issue) / count(*) AS issue_otif_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE receipt) / count(*) AS receipt_otif_pct
FROM compared
GROUP BY business_unit
