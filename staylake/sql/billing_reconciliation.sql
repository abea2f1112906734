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
), latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), folio_lines AS (
    SELECT c.folio_id, c.charge_id, split_part(c.folio_id, '-', 1) || '-' || split_part(c.folio_id, '-', 2) AS owner_id,
        c.service_date AS date, c.name, '0' AS account, c.net, c.gross, lower(l.status) AS status, 'folios' AS source
    FROM charges c JOIN latest l
      ON l.id = split_part(c.folio_id, '-', 1) || '-' || split_part(c.folio_id, '-', 2)
    WHERE c.kind = 'reservation' AND lower(l.status) IN ('inhouse', 'checkedout')
      AND strpos(c.folio_id, '-') > 0
), group_lines AS (
    SELECT folio_id, charge_id, split_part(charge_id, '-', 1) || CASE WHEN strpos(charge_id, '-') > 0
               THEN '-' || split_part(charge_id, '-', 2) ELSE '' END AS owner_id,
        service_date AS date, name, '0' AS account, net, gross, 'checkedout' AS status, 'folios_Booking' AS source
    FROM charges WHERE kind = 'booking'
), lines AS (
    SELECT owner_id, name, gross FROM folio_lines
    UNION ALL SELECT owner_id, name, gross FROM group_lines
    WHERE regexp_matches(owner_id, '[0-9]$') AND date <= DATE '2025-06-30'
), paid AS (
    SELECT owner_id, count(*) AS posted_lines, sum(gross) AS posted_gross FROM lines
    WHERE name IS NULL OR NOT (lower(name) LIKE '%tip%' OR lower(name) LIKE '%deposit%')
    GROUP BY owner_id
)
SELECT id, property.id AS property_id, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
    totalGrossAmount.amount AS expected_gross, coalesce(posted_lines, 0) AS posted_lines,
    coalesce(posted_gross, 0) AS posted_gross, coalesce(posted_gross, 0) - totalGrossAmount.amount AS difference
FROM latest LEFT JOIN paid ON id = owner_id WHERE lower(status) = 'checkedout'
