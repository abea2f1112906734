WITH polls AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY CAST(updated AS TIMESTAMPTZ) DESC) AS version_rank
        FROM folios f WHERE kind = 'external')
    WHERE version_rank = 1
)
SELECT id AS reservation_id, split_part(id, '-', 1) AS property_id,
    TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on, TRY_CAST(substr(created, 1, 10) AS DATE) AS arrival,
    TRY_CAST(substr(created, 1, 10) AS DATE) AS departure, 'PM' AS unit_group, 'INTERNAL' AS rate_plan,
    'CheckedOut' AS status, 1 AS adults
FROM polls
WHERE len(list_filter(charges, lambda c: c.movedReason IS NULL AND c.routedTo IS NULL)) > 0
