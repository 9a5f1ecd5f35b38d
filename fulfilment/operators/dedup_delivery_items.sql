-- One row per lips (VBELN, POSNR): highest LFIMG, then the smallest
-- reference, material, plant, location and unit, NULLs last.
SELECT VBELN, POSNR, VGBEL, VGPOS, MATNR, WERKS, LGORT, LFIMG, MEINS
FROM (
    SELECT *, row_number() OVER (PARTITION BY VBELN, POSNR ORDER BY LFIMG DESC NULLS LAST, VGBEL ASC NULLS LAST, VGPOS ASC NULLS LAST, MATNR ASC NULLS LAST, WERKS ASC NULLS LAST, LGORT ASC NULLS LAST, MEINS ASC NULLS LAST) AS rn
    FROM lips
)
WHERE rn = 1
