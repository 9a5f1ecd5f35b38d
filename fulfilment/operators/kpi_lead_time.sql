-- uses: fact_delivery_item
SELECT count(lead_time_days) AS items,
       avg(lead_time_days) AS mean_days,
       min(lead_time_days) AS min_days,
       max(lead_time_days) AS max_days,
       quantile_cont(lead_time_days, 0.5) AS median_days,
       quantile_cont(lead_time_days, 0.9) AS p90_days
FROM fact_delivery_item
