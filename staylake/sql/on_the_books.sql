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
), dates AS (
    SELECT unnest([DATE '2025-06-27', DATE '2025-06-28', DATE '2025-06-29', DATE '2025-06-30',
                   DATE '2024-06-27', DATE '2024-06-28', DATE '2024-06-29', DATE '2024-06-30',
                   DATE '2023-06-30', DATE '2022-06-30']) AS pace_date
), slices AS (
    SELECT property_id, booked_on, cancelled_on, s.serviceDate AS date, s.baseAmount.netAmount AS net
    FROM (SELECT property_id, booked_on, cancelled_on, unnest(timeSlices) AS s FROM flat WHERE booked_on IS NOT NULL)
)
SELECT d.pace_date, s.property_id, date_trunc('month', s.date)::DATE AS stay_month, count(*) AS nights,
    CAST(sum(s.net) AS DECIMAL(18, 8)) AS room_net
FROM slices s JOIN dates d
  ON s.booked_on <= d.pace_date AND (s.cancelled_on IS NULL OR s.cancelled_on > d.pace_date)
 AND s.date >= date_trunc('month', d.pace_date)
 AND s.date <= last_day(date_trunc('month', d.pace_date) + INTERVAL 11 MONTH)
GROUP BY ALL
