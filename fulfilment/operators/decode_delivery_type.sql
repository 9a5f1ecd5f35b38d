SELECT h.VBELN AS delivery_id, h.LFART AS delivery_type_code, coalesce(t.DESCRIPTION, h.LFART) AS delivery_type
FROM likp h
LEFT JOIN delivery_type_decode t ON t.LFART = h.LFART
