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
), nights AS (
    SELECT property_id, s.serviceDate AS date, s.baseAmount.netAmount AS net
    FROM (SELECT property_id, unnest(timeSlices) AS s FROM flat WHERE lower(status) NOT IN ('canceled', 'noshow'))
), agg AS (
    SELECT property_id, date_trunc('month', date)::DATE AS month, count(*) AS room_nights,
           CAST(sum(net) AS DECIMAL(18, 8)) AS room_net
    FROM nights GROUP BY ALL
), cap AS (
    SELECT property_id, arg_min(capacity, hotel_id) AS capacity FROM hotels GROUP BY property_id
)
SELECT a.property_id, a.month, a.room_nights, a.room_net, CAST(a.room_net AS DOUBLE) / a.room_nights AS adr,
    c.capacity,
    CAST(a.room_net AS DOUBLE) / (c.capacity * dayofmonth(last_day(a.month))) AS revpar
FROM agg a LEFT JOIN cap c ON a.property_id = c.property_id
