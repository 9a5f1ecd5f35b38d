WITH moves AS (
    SELECT DISTINCT ON (MOVE_ID) MATNR, WERKS, LGORT, BUDAT, coalesce(MENGE, 0) AS q FROM matdoc
),
places AS (SELECT DISTINCT MATNR, WERKS, LGORT FROM moves),
months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
sums AS (
    SELECT p.MATNR, p.WERKS, p.LGORT, t.month,
           coalesce(sum(m.q) FILTER (WHERE m.BUDAT < t.month), 0) AS opening,
           coalesce(sum(m.q) FILTER (WHERE m.BUDAT >= t.month AND m.q > 0), 0) AS received,
           coalesce(-sum(m.q) FILTER (WHERE m.BUDAT >= t.month AND m.q < 0), 0) AS issued
    FROM places p CROSS JOIN months t
    LEFT JOIN moves m ON m.MATNR = p.MATNR AND m.WERKS = p.WERKS AND m.LGORT = p.LGORT
        AND m.BUDAT < t.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT MATNR AS material_id, WERKS AS plant, LGORT AS storage_location, month,
       CAST(opening AS BIGINT) AS opening_stock, CAST(received AS BIGINT) AS received, CAST(issued AS BIGINT) AS issued,
       CAST(opening + received - issued AS BIGINT) AS closing_stock
FROM sums
