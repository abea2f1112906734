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
    SELECT property_id, date_trunc('month', arrival)::DATE AS month,
        CAST(CASE lower(channelCode)
            WHEN 'direct' THEN 145 WHEN 'ibe' THEN 2 WHEN 'bookingcom' THEN 144 WHEN 'channelmanager' THEN 141
            WHEN 'expedia' THEN 143 WHEN 'hrs' THEN 142 WHEN 'homelike' THEN 8 WHEN 'altovita' THEN 8
            WHEN 'desvu' THEN 8 END AS INTEGER) AS channel_no,
        count(*) AS reservations, sum(greatest(departure - arrival, 0)) AS room_nights
    FROM flat WHERE lower(status) <> 'canceled'
    GROUP BY ALL
)
SELECT property_id, month, channel_no, reservations, CAST(room_nights AS BIGINT) AS room_nights,
    reservations / sum(reservations) OVER (PARTITION BY property_id, month) AS share
FROM grouped
