-- uses: join_order_line
SELECT j.delivery_id, j.delivery_item_id, j.sales_order_id, o.KUNNR AS customer_id, o.ERDAT AS order_date
FROM join_order_line j
LEFT JOIN vbak o ON o.VBELN = j.sales_order_id
