WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), sliced AS (
    SELECT id, status, unnest(timeSlices) AS s FROM latest WHERE lower(status) IN ('confirmed', 'canceled', 'noshow')
)
SELECT id AS owner_id, s.serviceDate AS date, s.unitGroup.code AS name, '0' AS account,
    s.baseAmount.netAmount AS net, s.baseAmount.grossAmount AS gross,
    CASE WHEN lower(status) = 'confirmed' THEN 'confirmed' ELSE 'canceled_noshow' END AS status,
    'timeslices_room' AS source
FROM sliced
