WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), ids AS (
    SELECT reservation_key, max(reservation_no) AS reservation_no FROM reservation_ids GROUP BY reservation_key
), codes AS (
    SELECT code2, min(hotel_id) AS hotel_id FROM hotels GROUP BY code2
), keyed AS (
    SELECT id, property.id || '-' || id AS reservation_key,
           property.id || '-' || bookingId || '-1' AS lead_key, right(property.id, 2) AS code2
    FROM latest
)
SELECT k.id, k.reservation_key, k.lead_key, k.code2, c.hotel_id, i.reservation_no, l.reservation_no AS lead_no
FROM keyed k LEFT JOIN codes c ON k.code2 = c.code2
LEFT JOIN ids i ON k.reservation_key = i.reservation_key
LEFT JOIN ids l ON k.lead_key = l.reservation_key
