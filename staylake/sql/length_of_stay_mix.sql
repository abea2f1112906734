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
), grouped AS (
    SELECT property_id, CASE WHEN departure - arrival > 14 THEN '15+' ELSE CAST(departure - arrival AS VARCHAR) END AS bucket,
           count(*) AS reservations
    FROM flat WHERE lower(status) <> 'canceled' AND departure >= arrival GROUP BY ALL
)
SELECT property_id, bucket, reservations, reservations / sum(reservations) OVER (PARTITION BY property_id) AS share
FROM grouped
