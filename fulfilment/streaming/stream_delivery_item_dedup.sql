-- uses: dedup_delivery_items
SELECT * FROM dedup_delivery_items
