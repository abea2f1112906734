WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, bookingId AS booking_id, property.id AS property_id, status,
    TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
    TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
    TRY_CAST(substr(cancellationTime, 1, 10) AS DATE) AS cancelled_on,
    CAST(CAST(modified AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS modified, adults,
    CAST(coalesce(len(childrenAges), 0) AS INTEGER) AS children, unitGroup.code AS unit_group,
    ratePlan.code AS rate_plan, channelCode AS channel,
    CAST(TRY_CAST(substr(departure, 1, 10) AS DATE) - TRY_CAST(substr(arrival, 1, 10) AS DATE) AS INTEGER) AS nights
FROM latest
