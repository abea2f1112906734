WITH versions AS (
    SELECT DISTINCT id, property.id AS property_id, status, modified, timeSlices,
        CAST(modified AS TIMESTAMPTZ) AS stamp, CAST(substr(modified, 1, 10) AS DATE) AS modified_on,
        TRY_CAST(substr(arrival, 1, 10) AS DATE) AS arrival, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
        TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
        TRY_CAST(substr(cancellationTime, 1, 10) AS DATE) AS cancelled_on
    FROM reservations
), dates AS (
    SELECT unnest([DATE '2025-06-23', DATE '2025-06-30']) AS seen_on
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
), nights AS (
    SELECT seen_on, id, property_id, s.serviceDate AS date, s.baseAmount.netAmount AS net
    FROM (SELECT seen_on, id, property_id, unnest(timeSlices) AS s FROM seen WHERE live)
    WHERE s.serviceDate >= DATE '2025-06-30'
), sides AS (
    SELECT property_id, CAST(date_trunc('month', date) AS DATE) AS month, net, seen_on = DATE '2025-06-30' AS is_now,
        id IN (SELECT id FROM seen WHERE live AND seen_on = DATE '2025-06-23') AS was,
        id IN (SELECT id FROM seen WHERE live AND seen_on = DATE '2025-06-30') AS remains
    FROM nights
), counted AS (
    SELECT property_id, month, count(*) FILTER (NOT is_now) AS nights_before, count(*) FILTER (is_now) AS nights_now,
        count(*) FILTER (is_now AND NOT was) AS nights_new, count(*) FILTER (NOT is_now AND NOT remains) AS nights_lost,
        coalesce(sum(net) FILTER (NOT is_now), 0) AS net_before, coalesce(sum(net) FILTER (is_now), 0) AS net_now
    FROM sides GROUP BY ALL
)
SELECT *, nights_now - nights_before - nights_new + nights_lost AS nights_changed FROM counted
