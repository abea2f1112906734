WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), groups AS (
    SELECT unit_group, max(CASE WHEN lower(unit_type) = 'bedroom' THEN 1 ELSE 0 END) AS bedroom
    FROM unit_groups GROUP BY unit_group
), stays AS (
    SELECT l.id, l.property.id AS property_id, l.status, l.adults, l.unitGroup.type AS api_type,
        CASE WHEN l.ratePlan.code IN ('COMPLIMENTARY', 'COMP', 'COMP City', 'COMP HB', 'COMP_HB') THEN 1
             WHEN l.ratePlan.code = 'ZERO' THEN 2 WHEN l.ratePlan.code = 'HOUSE' THEN 4 ELSE 0 END AS rate_type,
        TRY_CAST(substr(l.arrival, 1, 10) AS DATE) AS a, TRY_CAST(substr(l.departure, 1, 10) AS DATE) AS d,
        coalesce(g.bedroom, 0) AS bedroom
    FROM latest l LEFT JOIN groups g
      ON g.unit_group = CASE WHEN l.unitGroup.code IN ('PBL', 'PGO', 'PDI') THEN left(l.unitGroup.code, 2)
                             ELSE l.unitGroup.code END
    WHERE l.cancellationTime IS NULL
), days AS (
    SELECT *, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS date FROM stays WHERE d >= a
), facts AS (
    SELECT property_id, date, adults, rate_type,
        CASE WHEN date = a THEN 1 WHEN date = d THEN 3 ELSE 2 END AS day_role,
        CASE WHEN bedroom = 1 AND date <> d THEN 1 ELSE 0 END AS room_night,
        coalesce(lower(status) IN ('inhouse', 'checkedout'), false) AS live,
        coalesce(lower(status) = 'noshow', false) AS no_show,
        coalesce(lower(api_type) = 'bedroom', false) AS api_bedroom
    FROM days
), occupancy AS (
    SELECT property_id, date,
        CAST(coalesce(sum(room_night) FILTER (WHERE live), 0) AS BIGINT) AS rooms_occupied,
        count(*) FILTER (WHERE live AND day_role = 1) AS arrivals,
        count(*) FILTER (WHERE live AND day_role = 3) AS departures,
        CAST(coalesce(sum(adults) FILTER (WHERE live AND day_role IN (1, 2) AND api_bedroom), 0) AS BIGINT) AS persons,
        CAST(coalesce(sum(room_night) FILTER (WHERE live AND rate_type = 1), 0) AS BIGINT) AS complimentary_rooms,
        CAST(coalesce(sum(room_night) FILTER (WHERE live AND rate_type = 4), 0) AS BIGINT) AS house_use_rooms,
        CAST(coalesce(sum(room_night) FILTER (WHERE no_show AND day_role = 1), 0) AS BIGINT) AS no_show_rooms
    FROM facts GROUP BY ALL
)
SELECT * FROM occupancy
