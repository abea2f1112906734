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
), outlet_lines AS (
    SELECT folio_id, charge_id, folio_id AS owner_id, service_date AS date, name, '0' AS account, net, gross,
        'checkedout' AS status, 'folios_external' AS source
    FROM charges WHERE kind = 'external'
), lines AS (
    SELECT * FROM folio_lines
    UNION ALL SELECT * FROM group_lines WHERE regexp_matches(owner_id, '[0-9]$') AND date <= DATE '2025-06-30'
    UNION ALL SELECT * FROM outlet_lines WHERE regexp_matches(owner_id, '[0-9]$') AND date <= DATE '2025-06-30'
), rev AS (
    SELECT * FROM lines WHERE name IS NULL OR NOT (lower(name) LIKE '%tip%' OR lower(name) LIKE '%deposit%')
), hotel AS (
    SELECT property_id, arg_min(hotel_id, hotel_id) AS hotel_id FROM hotels GROUP BY property_id
), cur AS (
    SELECT hotel_id, min(currency) AS currency FROM hotels GROUP BY hotel_id
), fx AS (
    SELECT currency, year, month, min(rate) AS rate FROM fx_rates GROUP BY ALL
), totals AS (
    SELECT h.hotel_id, CAST(year(r.date) AS INTEGER) AS year, CAST(month(r.date) AS INTEGER) AS month,
        CAST(sum(r.net) AS DECIMAL(18, 8)) AS net, CAST(sum(r.gross) AS DECIMAL(18, 8)) AS gross
    FROM rev r JOIN hotel h ON split_part(r.owner_id, '-', 1) = h.property_id GROUP BY ALL
)
SELECT t.hotel_id, t.year, t.month, c.currency, t.net, t.gross, f.rate,
    CAST(t.net AS DOUBLE) / CAST(f.rate AS DOUBLE) AS net_eur, CAST(t.gross AS DOUBLE) / CAST(f.rate AS DOUBLE) AS gross_eur
FROM totals t LEFT JOIN cur c ON t.hotel_id = c.hotel_id
LEFT JOIN fx f ON f.currency = c.currency AND f.year = t.year AND f.month = t.month
