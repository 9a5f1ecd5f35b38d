-- uses: dedup_delivery_items
SELECT c.VBELN AS delivery_id, c.POSNR AS delivery_item_id, c.row_count, v.distinct_versions,
       c.row_count - 1 AS dropped_rows, d.LFIMG AS kept_quantity
FROM (SELECT VBELN, POSNR, count(*) AS row_count FROM lips GROUP BY ALL HAVING count(*) > 1) c
JOIN (SELECT VBELN, POSNR, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM lips) GROUP BY ALL) v
  ON v.VBELN = c.VBELN AND v.POSNR = c.POSNR
JOIN dedup_delivery_items d ON d.VBELN = c.VBELN AND d.POSNR = c.POSNR
