WITH blocks AS (
    SELECT * EXCLUDE (rn) FROM (SELECT b.*, row_number() OVER (PARTITION BY id) AS rn FROM group_blocks b) WHERE rn = 1
), nights AS (
    SELECT b.id AS block_id, b.property.id AS property_id, b.status,
        TRY_CAST(substr(s.from, 1, 10) AS DATE) AS night, CAST(i - 1 AS INTEGER) AS night_index,
        s.blockedUnits AS blocked, s.pickedUnits AS picked, s.blockedUnits - s.pickedUnits AS open_units,
        s.baseAmount.netAmount AS base_net, s.baseAmount.grossAmount AS base_gross,
        s.totalGrossAmount.amount AS total_gross
    FROM blocks b, unnest(b.timeSlices) WITH ORDINALITY AS t(s, i)
)
SELECT n.block_id, n.night_index, n.night, n.open_units AS rooms,
    TRY_CAST(substr(b."from", 1, 10) AS DATE) AS arrival, TRY_CAST(substr(b."to", 1, 10) AS DATE) AS departure,
    CAST(CASE lower(b.status) WHEN 'tentative' THEN 4 WHEN 'definite' THEN 0 END AS INTEGER) AS status_code
FROM nights n JOIN blocks b ON n.block_id = b.id WHERE n.open_units > 0
