WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, status, TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival,
    TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
    CAST(CAST(modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS modified
FROM latest
