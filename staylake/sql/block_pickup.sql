WITH blocks AS (
    SELECT * EXCLUDE (rn) FROM (SELECT b.*, row_number() OVER (PARTITION BY id) AS rn FROM group_blocks b) WHERE rn = 1
)
SELECT id AS block_id, property.id AS property_id, status,
    CAST(coalesce(len(timeSlices), 0) AS INTEGER) AS nights,
    CAST(coalesce(list_sum(list_transform(timeSlices, lambda s: coalesce(s.blockedUnits, 0))), 0) AS BIGINT) AS blocked,
    CAST(coalesce(list_sum(list_transform(timeSlices, lambda s: coalesce(s.pickedUnits, 0))), 0) AS BIGINT) AS picked,
    CAST(coalesce(len(list_filter(timeSlices, lambda s: s.blockedUnits - s.pickedUnits > 0)), 0) AS INTEGER) AS open_nights,
    CASE WHEN coalesce(list_sum(list_transform(timeSlices, lambda s: coalesce(s.blockedUnits, 0))), 0) <> 0
         THEN CAST(coalesce(list_sum(list_transform(timeSlices, lambda s: coalesce(s.pickedUnits, 0))), 0) AS DOUBLE)
              / list_sum(list_transform(timeSlices, lambda s: coalesce(s.blockedUnits, 0))) END AS pickup_rate
FROM blocks
