WITH polls AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY CAST(updated AS TIMESTAMPTZ) DESC) AS version_rank
        FROM folios f)
    WHERE version_rank = 1
), charges AS (
    SELECT id AS folio_id, kind, c.id AS charge_id, c.name AS name,
        TRY_CAST(substr(c.serviceDate, 1, 10) AS DATE) AS service_date,
        c.amount.netAmount AS net, c.amount.grossAmount AS gross
    FROM (SELECT id, kind, unnest(charges) AS c FROM polls)
    WHERE c.movedReason IS NULL AND c.routedTo IS NULL
)
SELECT * FROM charges
