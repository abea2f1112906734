WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), sliced AS (
    SELECT id, status, unnest(timeSlices) AS s FROM latest WHERE lower(status) IN ('confirmed', 'canceled', 'noshow')
), services AS (
    SELECT id, status, s.serviceDate AS date, unnest(s.includedServices) AS x FROM sliced
), forecast AS (
    SELECT id AS owner_id, s.serviceDate AS date, '0' AS account, s.baseAmount.netAmount AS net,
        CASE WHEN lower(status) = 'confirmed' THEN 'confirmed' ELSE 'canceled_noshow' END AS status
    FROM sliced
    UNION ALL
    SELECT id, date, x.service.code, x.amount.netAmount,
        CASE WHEN lower(status) = 'confirmed' THEN 'confirmed' ELSE 'canceled_noshow' END
    FROM services
)
SELECT * FROM forecast WHERE NOT coalesce(lower(status) = 'confirmed' AND date < DATE '2025-06-30', false)
