WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, CAST(CASE lower(channelCode)
    WHEN 'direct' THEN 145 WHEN 'ibe' THEN 2 WHEN 'bookingcom' THEN 144 WHEN 'channelmanager' THEN 141
    WHEN 'expedia' THEN 143 WHEN 'hrs' THEN 142 WHEN 'homelike' THEN 8 WHEN 'altovita' THEN 8
    WHEN 'desvu' THEN 8 END AS INTEGER) AS channel_no
FROM latest
