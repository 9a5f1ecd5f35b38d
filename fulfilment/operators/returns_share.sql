SELECT month, orders, return_orders, CAST(return_orders AS DOUBLE) / CAST(orders AS DOUBLE) AS return_share
FROM (
    SELECT CAST(date_trunc('month', ERDAT) AS DATE) AS month, count(*) AS orders,
           count(*) FILTER (WHERE AUART = 'RE') AS return_orders
    FROM vbak
    GROUP BY ALL
)
