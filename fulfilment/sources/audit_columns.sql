SELECT *, 'MARA.csv' AS _source_file, TIMESTAMP '2025-07-01 06:00:00' AS _ingested_at FROM mara
