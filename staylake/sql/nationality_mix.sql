WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), flat AS (
    SELECT id, property.id AS property_id, status, channelCode, adults, primaryGuest, timeSlices,
        TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
        TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
        TRY_CAST(substr(cancellationTime, 1, 10) AS DATE) AS cancelled_on
    FROM latest
)
SELECT property_id, CAST(year(arrival) AS INTEGER) AS year,
    CASE WHEN upper(trim(primaryGuest.nationalityCountryCode)) IS NULL
           OR upper(trim(primaryGuest.nationalityCountryCode)) = '' THEN 'XX'
         ELSE upper(trim(primaryGuest.nationalityCountryCode)) END AS nationality,
    count(*) AS reservations, CAST(sum(adults) AS BIGINT) AS adults
FROM flat WHERE lower(status) <> 'canceled' GROUP BY ALL
