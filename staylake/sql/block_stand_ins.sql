WITH blocks AS (
    SELECT * EXCLUDE (rn) FROM (SELECT b.*, row_number() OVER (PARTITION BY id) AS rn FROM group_blocks b) WHERE rn = 1
)
SELECT id AS reservation_id, property.id AS property_id, TRY_CAST(substr("from", 1, 10) AS DATE) AS arrival,
    TRY_CAST(substr("to", 1, 10) AS DATE) AS departure, TRY_CAST(substr(created, 1, 10) AS DATE) AS booked_on,
    timeSlices[1].blockedUnits - timeSlices[1].pickedUnits AS rooms,
    timeSlices[1].blockedUnits - timeSlices[1].pickedUnits AS adults, 4 AS status_code,
    unitGroup.code AS unit_group, ratePlan.code AS rate_plan, CAST(NULL AS VARCHAR) AS segment
FROM blocks WHERE timeSlices[1].blockedUnits - timeSlices[1].pickedUnits > 0
