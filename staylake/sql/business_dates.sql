WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
    TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
    TRY_CAST(substr(modified, 1, 10) AS DATE) AS modified_on,
    coalesce(TRY_CAST(substr(cancellationTime, 1, 10) AS DATE), DATE '1900-01-01') AS cancelled_on
FROM latest
