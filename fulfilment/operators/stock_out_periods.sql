WITH moved AS (
    SELECT MATNR, WERKS, BUDAT, sum(coalesce(MENGE, 0)) AS net FROM (SELECT DISTINCT ON (MOVE_ID) * FROM matdoc)
    WHERE BUDAT <= DATE '2025-07-04' GROUP BY ALL
), calendar AS (
    SELECT MATNR, WERKS, CAST(unnest(generate_series(min(BUDAT), DATE '2025-07-04', INTERVAL 1 DAY)) AS DATE) AS day FROM moved GROUP BY MATNR, WERKS
), per_day AS (
    SELECT c.MATNR, c.WERKS, c.day, sum(coalesce(m.net, 0)) OVER (PARTITION BY c.MATNR, c.WERKS ORDER BY c.day) AS stock
    FROM calendar c LEFT JOIN moved m ON m.MATNR = c.MATNR AND m.WERKS = c.WERKS AND m.BUDAT = c.day
), empty_days AS (
    SELECT MATNR, WERKS, day, day - CAST(row_number() OVER (PARTITION BY MATNR, WERKS ORDER BY day) AS INTEGER) AS island FROM per_day WHERE stock <= 0
), periods AS (
    SELECT MATNR, WERKS, min(day) AS first_day, max(day) AS last_day FROM empty_days GROUP BY MATNR, WERKS, island
), issued AS (
    SELECT VGBEL, VGPOS, min(WADAT_IST) AS issue FROM lips JOIN likp USING (VBELN) GROUP BY ALL
), waiting AS (
    SELECT l.*, o.ERDAT AS since, coalesce(issue - 1, DATE '2025-07-04') AS until
    FROM vbap l JOIN vbak o USING (VBELN) LEFT JOIN issued i ON i.VGBEL = l.VBELN AND i.VGPOS = l.POSNR
    WHERE o.ERDAT IS NOT NULL
)
SELECT p.MATNR AS material_id, p.WERKS AS plant, first_day, last_day, w.VBELN AS sales_order_id, w.POSNR AS sales_order_item_id,
       CASE WHEN w.VBELN IS NULL THEN 0 ELSE least(last_day, until) - greatest(first_day, since) + 1 END AS waiting_days
FROM periods p LEFT JOIN waiting w ON w.MATNR = p.MATNR AND w.WERKS = p.WERKS AND greatest(first_day, since) <= least(last_day, until)
