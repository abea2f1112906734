WITH blocks AS (
    SELECT * EXCLUDE (rn) FROM (SELECT b.*, row_number() OVER (PARTITION BY id) AS rn FROM group_blocks b) WHERE rn = 1
), nights AS (
    SELECT b.id AS block_id, b.property.id AS property_id, b.status,
        TRY_CAST(substr(s.from, 1, 10) AS DATE) AS night, CAST(i - 1 AS INTEGER) AS night_index,
        s.blockedUnits AS blocked, s.pickedUnits AS picked, s.blockedUnits - s.pickedUnits AS open_units,
        s.baseAmount.netAmount AS base_net, s.baseAmount.grossAmount AS base_gross,
        s.totalGrossAmount.amount AS total_gross
    FROM blocks b, unnest(b.timeSlices) WITH ORDINALITY AS t(s, i)
), board AS (
    SELECT block_id, night_index, night,
        CAST(trunc(total_gross) * open_units - trunc(CAST(base_gross AS DOUBLE) * open_units) AS DECIMAL(18, 8)) AS gross
    FROM nights WHERE open_units > 0 AND trunc(total_gross) > trunc(base_gross)
)
SELECT block_id AS owner_id, night_index, night AS date, '102021' AS account,
    CAST(gross * 0.9 AS DECIMAL(18, 8)) AS net, gross, 'inhouse/confirmed' AS status, 'blocks_F&B' AS source
FROM board
