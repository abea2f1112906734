WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), stays AS (
    SELECT id, TRY_CAST(substr(arrival, 1, 10) AS DATE) AS a,
        TRY_CAST(substr(departure, 1, 10) AS DATE) - TRY_CAST(substr(arrival, 1, 10) AS DATE) AS nights,
        CAST(totalGrossAmount.amount AS DOUBLE) AS total
    FROM latest
)
SELECT id AS owner_id, CAST(a + CAST(i AS INTEGER) AS DATE) AS date, total / nights * 0.9 AS net, total / nights AS gross
FROM stays, range(0, nights) AS t(i) WHERE nights > 0
