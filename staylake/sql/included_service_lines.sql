WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), sliced AS (
    SELECT id, status, unnest(timeSlices) AS s FROM latest WHERE lower(status) IN ('confirmed', 'canceled', 'noshow')
), services AS (
    SELECT id, status, s.serviceDate AS date, unnest(s.includedServices) AS x FROM sliced
)
SELECT id AS owner_id, date, x.service.name AS name, x.service.code AS account, x.amount.netAmount AS net,
    x.amount.grossAmount AS gross,
    CASE WHEN lower(status) = 'confirmed' THEN 'confirmed' ELSE 'canceled_noshow' END AS status,
    'timeslices_services' AS source
FROM services
