SELECT reservation_key, reservation_no, external_ref FROM (
    SELECT *, row_number() OVER (PARTITION BY reservation_key ORDER BY reservation_no DESC) AS rk
    FROM reservation_ids)
WHERE rk = 1
