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
SELECT property_id, date_trunc('month', arrival)::DATE AS month, count(*) AS bookings,
    count(*) FILTER (WHERE lower(status) = 'canceled') AS cancelled,
    count(*) FILTER (WHERE lower(status) = 'noshow') AS no_shows,
    count(*) FILTER (WHERE lower(status) = 'canceled') / count(*) AS cancel_rate,
    count(*) FILTER (WHERE lower(status) = 'noshow') / count(*) AS no_show_rate
FROM flat GROUP BY ALL
