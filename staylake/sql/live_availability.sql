WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1 AND lower(status) NOT IN ('canceled', 'noshow')
), bedrooms AS (
    SELECT DISTINCT unit_group FROM unit_groups WHERE lower(unit_type) = 'bedroom'
), stays AS (
    SELECT property.id AS property_id, TRY_CAST(substr(arrival, 1, 10) AS DATE) AS a,
        TRY_CAST(substr(departure, 1, 10) AS DATE) AS d
    FROM latest
    WHERE CASE WHEN unitGroup.code IN ('PBL', 'PGO', 'PDI') THEN left(unitGroup.code, 2) ELSE unitGroup.code END
        IN (SELECT unit_group FROM bedrooms)
), nights AS (
    SELECT property_id, CAST(unnest(generate_series(a, d - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM stays WHERE d > a
), sold AS (
    SELECT property_id, date, count(*) AS rooms_sold FROM nights GROUP BY ALL
), rooms AS (
    SELECT property_id, min_by(capacity, hotel_id) AS capacity FROM hotels GROUP BY property_id
)
SELECT s.*, r.capacity, r.capacity - s.rooms_sold AS rooms_free FROM sold s LEFT JOIN rooms r USING (property_id)
