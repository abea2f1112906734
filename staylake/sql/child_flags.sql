WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), hotel_of AS (
    SELECT property_id, min(hotel_id) AS hotel_id FROM hotels GROUP BY property_id
), bands AS (
    SELECT hotel_id, age, min(history_band) AS history_band, min(future_band) AS future_band
    FROM child_bands WHERE hotel_id IS NOT NULL GROUP BY hotel_id, age
), kids AS (
    SELECT l.id AS reservation_id, h.hotel_id, unnest(l.childrenAges) AS age
    FROM latest l LEFT JOIN hotel_of h ON l.property.id = h.property_id
), child_groups AS (
    SELECT k.reservation_id, k.hotel_id, k.age, b.history_band, b.future_band
    FROM kids k LEFT JOIN bands b ON k.hotel_id = b.hotel_id AND k.age = b.age
)
SELECT l.id,
    CAST(coalesce(max(CASE WHEN g.history_band = 'child1' THEN 1 ELSE 0 END), 0) AS INTEGER) AS flag_child1,
    CAST(coalesce(max(CASE WHEN g.history_band = 'child2' THEN 1 ELSE 0 END), 0) AS INTEGER) AS flag_child2,
    CAST(coalesce(max(CASE WHEN g.history_band = 'child3' THEN 1 ELSE 0 END), 0) AS INTEGER) AS flag_child3,
    CAST(coalesce(max(CASE WHEN g.history_band = 'child4' THEN 1 ELSE 0 END), 0) AS INTEGER) AS flag_child4
FROM latest l LEFT JOIN child_groups g ON l.id = g.reservation_id GROUP BY l.id
