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
), leads AS (
    SELECT property_id, date_trunc('month', arrival)::DATE AS month, arrival - booked_on AS lead
    FROM flat WHERE booked_on IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_id, month ORDER BY lead) AS pos,
           count(*) OVER (PARTITION BY property_id, month) AS n
    FROM leads
)
SELECT property_id, month, count(*) AS reservations, avg(lead) AS mean_lead,
    CAST(min(lead) FILTER (WHERE pos >= n / 2.0) AS INTEGER) AS median_lead,
    CAST(min(lead) AS INTEGER) AS min_lead, CAST(max(lead) AS INTEGER) AS max_lead
FROM ranked GROUP BY ALL
