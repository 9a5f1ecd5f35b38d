WITH shipped AS (
    SELECT DISTINCT o.VBELN AS number, i.VBELN AS delivery FROM vbak o JOIN lips i ON i.VGBEL = o.VBELN
), events AS (
    SELECT VBELN AS number, ERDAT AS day, 0 AS turn, 'ordered' AS name FROM vbak
    UNION ALL SELECT number, ERDAT, 1, 'created' FROM shipped JOIN likp ON VBELN = delivery
    UNION ALL SELECT number, WADAT_IST, 2, 'issued' FROM shipped JOIN likp ON VBELN = delivery
    UNION ALL SELECT number, CAST(RECEIVED_AT AS DATE), 3, 'received' FROM shipped JOIN delivery_times ON VBELN = delivery
), paths AS (
    SELECT string_agg(name, '>' ORDER BY day, turn) AS path, max(day) - min(day) AS days FROM events WHERE day IS NOT NULL GROUP BY number
)
SELECT path, count(*) AS orders, avg(days) AS mean_days FROM paths GROUP BY path
