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
), polls AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY CAST(updated AS TIMESTAMPTZ) DESC) AS version_rank
        FROM folios f WHERE kind = 'reservation')
    WHERE version_rank = 1
), bills AS (
    SELECT id, sum(c.amount.grossAmount) AS gross FROM (SELECT id, unnest(charges) AS c FROM polls)
    WHERE c.movedReason IS NULL AND c.routedTo IS NULL GROUP BY id
), stays AS (
    SELECT l.id, property.id AS property_id, totalGrossAmount.amount AS gross, c.hotel_id, i.reservation_no,
        CASE WHEN unitGroup.code IN ('PBL', 'PGO', 'PDI') THEN left(unitGroup.code, 2) ELSE unitGroup.code END AS unit,
        substr(departure, 1, 10) < substr(arrival, 1, 10) AS reversed
    FROM latest l JOIN keyed k ON l.id = k.id LEFT JOIN codes c ON k.code2 = c.code2
    LEFT JOIN ids i ON k.reservation_key = i.reservation_key
)
SELECT id AS record_id, 'unknown hotel' AS reason, property_id, gross FROM stays WHERE hotel_id IS NULL
UNION ALL SELECT id, 'no number', property_id, gross FROM stays WHERE reservation_no IS NULL
UNION ALL SELECT id, 'unknown unit', property_id, gross FROM stays
    WHERE unit IS NULL OR NOT EXISTS (SELECT 1 FROM unit_groups u WHERE u.unit_group = unit)
UNION ALL SELECT id, 'reversed stay', property_id, gross FROM stays WHERE reversed
UNION ALL SELECT id, 'no stay', NULL, gross FROM bills
    WHERE split_part(id, '-', 1) || '-' || split_part(id, '-', 2) NOT IN
        (SELECT id FROM latest WHERE lower(status) IN ('inhouse', 'checkedout'))
