WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id, CAST(CASE
    WHEN ratePlan.code IN ('COMPLIMENTARY', 'COMP', 'COMP City', 'COMP HB', 'COMP_HB') THEN 1
    WHEN ratePlan.code = 'ZERO' THEN 2 WHEN ratePlan.code = 'HOUSE' THEN 4 ELSE 0 END AS INTEGER) AS rate_type
FROM latest
