WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, TRY_CAST(substr(arrival, 1, 10) AS DATE) AS day
FROM latest
WHERE TRY_CAST(substr(arrival, 1, 10) AS DATE) >= DATE '2024-05-01'
  AND TRY_CAST(substr(arrival, 1, 10) AS DATE) < DATE '2024-06-01'
