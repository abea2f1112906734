WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), norm AS (
    SELECT id, CASE WHEN unitGroup.code IN ('PBL', 'PGO', 'PDI') THEN left(unitGroup.code, 2)
                    ELSE unitGroup.code END AS unit_group
    FROM latest
), groups AS (
    SELECT unit_group, min(category_no) AS category_no,
           max(CASE WHEN lower(unit_type) = 'bedroom' THEN 1 ELSE 0 END) AS bedroom
    FROM unit_groups GROUP BY unit_group
), stays AS (
    SELECT l.id, TRY_CAST(substr(l.arrival, 1, 10) AS DATE) AS a, TRY_CAST(substr(l.departure, 1, 10) AS DATE) AS d,
           coalesce(g.bedroom, 0) AS bedroom
    FROM latest l JOIN norm n ON l.id = n.id LEFT JOIN groups g ON n.unit_group = g.unit_group
), days AS (
    SELECT id, a, d, bedroom, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS date
    FROM stays WHERE d >= a
)
SELECT id, date, CAST(CASE WHEN date = a THEN 1 WHEN date = d THEN 3 ELSE 2 END AS INTEGER) AS day_role,
    CAST(CASE WHEN bedroom = 1 AND date <> d THEN 1 ELSE 0 END AS INTEGER) AS room_night
FROM days
