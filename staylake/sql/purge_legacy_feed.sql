SELECT * FROM published_future
WHERE NOT coalesce(hotel_id IN (50, 26, 27, 13, 33, 28, 15, 10, 11, 52, 20, 19)
    AND batch_tag LIKE 'guestfuturedaily!_2%' ESCAPE '!' AND import_date >= DATE '2025-06-27'
    AND EXISTS (SELECT 1 FROM published_future WHERE batch_tag LIKE '%!_new!_%' ESCAPE '!'
        AND import_date >= DATE '2025-06-27' AND reservation_no IS NOT NULL), false)
