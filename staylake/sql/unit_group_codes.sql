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
)
SELECT n.id, n.unit_group, g.category_no, CAST(coalesce(g.bedroom, 0) AS INTEGER) AS bedroom
FROM norm n LEFT JOIN groups g ON n.unit_group = g.unit_group
