-- uses: fact_delivery_item
SELECT lead_time_days, count(*) AS items,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM fact_delivery_item
WHERE lead_time_days IS NOT NULL
GROUP BY lead_time_days
