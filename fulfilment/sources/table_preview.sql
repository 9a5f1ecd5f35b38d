SELECT * FROM vbak ORDER BY VBELN LIMIT 5
