WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id,
    coalesce(CAST(modified AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-06-27 00:00:00+00', false) AS recent,
    coalesce(TRY_CAST(substr(arrival, 1, 10) AS DATE) > DATE '2024-05-01'
             AND TRY_CAST(substr(arrival, 1, 10) AS DATE) < DATE '2025-06-30', false) AS history,
    coalesce(TRY_CAST(substr(departure, 1, 10) AS DATE) >= DATE '2025-06-30', false) AS future,
    CASE WHEN lower(status) IN ('confirmed', 'canceled', 'noshow') THEN 'slices'
         WHEN lower(status) IN ('inhouse', 'checkedout') THEN 'folios' END AS route
FROM latest
