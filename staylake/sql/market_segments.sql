WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), seg AS (
    SELECT id, ratePlan.code AS plan,
           CASE WHEN marketSegment.code IS NULL OR marketSegment.code = '' THEN 'INDIVIDUAL'
                ELSE marketSegment.code END AS s
    FROM latest
)
SELECT id, CASE WHEN lower(s) = 'individual' AND lower(plan) LIKE '%gr%' THEN 'MICEGR'
                WHEN lower(s) = 'individual' AND lower(plan) LIKE '%cr%' THEN 'LEISUREGR'
                ELSE s END AS segment
FROM seg
