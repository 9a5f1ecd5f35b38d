SELECT h.VBELN AS delivery_id, h.LFART AS delivery_type_code, h.LFDAT AS planned_delivery_date,
       h.WADAT_IST AS actual_delivery_date
FROM likp h
WHERE NOT EXISTS (SELECT 1 FROM lips i WHERE i.VBELN = h.VBELN)
