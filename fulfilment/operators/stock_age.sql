WITH days AS (
    SELECT MATNR, WERKS, LGORT, BUDAT, sum(coalesce(MENGE, 0)) AS net, sum(greatest(coalesce(MENGE, 0), 0)) AS received
    FROM (SELECT DISTINCT ON (MOVE_ID) * FROM matdoc) WHERE BUDAT <= DATE '2025-07-04' GROUP BY ALL
), left_over AS (
    SELECT *, least(received, sum(net) OVER (PARTITION BY MATNR, WERKS, LGORT) - coalesce(sum(received) OVER (
        PARTITION BY MATNR, WERKS, LGORT ORDER BY BUDAT DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS quantity
    FROM days
)
SELECT MATNR AS material_id, WERKS AS plant, LGORT AS storage_location, BUDAT AS receipt_date, CAST(quantity AS BIGINT) AS quantity,
       DATE '2025-07-04' - BUDAT AS age_days
FROM left_over WHERE quantity > 0
