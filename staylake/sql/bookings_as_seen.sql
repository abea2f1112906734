WITH versions AS (
    SELECT DISTINCT id, property.id AS property_id, status, modified, timeSlices,
        CAST(modified AS TIMESTAMPTZ) AS stamp, CAST(substr(modified, 1, 10) AS DATE) AS modified_on,
        TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
        TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
        TRY_CAST(substr(cancellationTime, 1, 10) AS DATE) AS cancelled_on
    FROM reservations
), dates AS (
    SELECT unnest([DATE '2025-06-27', DATE '2025-06-28', DATE '2025-06-29', DATE '2025-06-30',
                   DATE '2024-06-27', DATE '2024-06-28', DATE '2024-06-29', DATE '2024-06-30',
                   DATE '2023-06-30', DATE '2022-06-30']) AS seen_on
), candidates AS (
    SELECT d.seen_on, v.*, modified_on <= seen_on AS known,
        row_number() OVER (PARTITION BY seen_on, id ORDER BY stamp) AS age
    FROM dates d CROSS JOIN versions v
), standing AS (
    SELECT *, row_number() OVER (PARTITION BY seen_on, id
        ORDER BY known DESC, CASE WHEN known THEN stamp END DESC, CASE WHEN known THEN modified END DESC, age) AS version_rank
    FROM candidates WHERE known OR (age = 1 AND booked_on <= seen_on)
), seen AS (
    SELECT *, NOT coalesce(cancelled_on <= seen_on OR (lower(status) = 'canceled' AND cancelled_on IS NULL)
        OR (lower(status) = 'noshow' AND arrival <= seen_on), false) AS live
    FROM standing WHERE version_rank = 1 AND departure >= seen_on
)
SELECT seen_on, id, property_id, status, booked_on, arrival, departure, live,
    CAST(coalesce(list_sum([s.baseAmount.netAmount FOR s IN timeSlices]), 0) AS DECIMAL(18, 8)) AS room_net
FROM seen
