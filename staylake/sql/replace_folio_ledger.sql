WITH oldest AS (
    SELECT * EXCLUDE (rk) FROM (SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY CAST(updated AS TIMESTAMPTZ)) AS rk
        FROM folios f) WHERE rk = 1
), newest AS (
    SELECT * EXCLUDE (rk) FROM (SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY CAST(updated AS TIMESTAMPTZ) DESC) AS rk
        FROM folios f) WHERE rk = 1
), changed AS (
    SELECT * FROM newest WHERE CAST(updated AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-06-27 00:00:00+00'
), target AS (
    SELECT id AS folio_id, c.id AS charge_id, c.amount.netAmount AS net, c.amount.grossAmount AS gross
    FROM (SELECT id, unnest(charges) AS c FROM oldest) WHERE c.movedReason IS NULL AND c.routedTo IS NULL
), batch AS (
    SELECT id AS folio_id, c.id AS charge_id, c.amount.netAmount AS net, c.amount.grossAmount AS gross
    FROM (SELECT id, unnest(charges) AS c FROM changed) WHERE c.movedReason IS NULL AND c.routedTo IS NULL
)
SELECT * FROM target WHERE folio_id NOT IN (SELECT id FROM changed)
UNION ALL SELECT * FROM batch
