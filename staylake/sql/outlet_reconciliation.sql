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
), sales AS (
    SELECT DISTINCT ON (transaction_id) * FROM pos_transactions
), tills AS (
    SELECT pos_id, arg_min(hotel_id, hotel_id) AS hotel_id, arg_min(pos_launch, hotel_id) AS pos_launch
    FROM hotels WHERE pos_id IS NOT NULL GROUP BY pos_id
), till_days AS (
SELECT t.hotel_id, CAST(s.sold_at AS DATE) AS day, CAST(sum(s.net) AS DECIMAL(18, 8)) AS net
FROM sales s JOIN tills t ON s.pos_id = t.pos_id
WHERE s.payment_type IS NOT NULL AND s.payment_type NOT IN (10, 11) AND t.pos_launch IS NOT NULL
  AND CAST(s.sold_at AS DATE) >= t.pos_launch
GROUP BY ALL
), properties AS (
    SELECT property_id, min(hotel_id) AS hotel_id, arg_min(pos_launch, hotel_id) AS pos_launch,
        min_by(coalesce(pos_id, ''), hotel_id) AS pos_id
    FROM hotels GROUP BY property_id
), folio_days AS (
    SELECT hotel_id, date AS day, sum(net) AS net
    FROM outlet_lines JOIN properties ON property_id = split_part(owner_id, '-', 1)
    WHERE regexp_matches(owner_id, '[0-9]$') AND date <= DATE '2025-06-30' AND upper(owner_id) LIKE '%-FB2%'
        AND pos_id <> '' AND date >= pos_launch
        AND (name IS NULL OR NOT (lower(name) LIKE '%tip%' OR lower(name) LIKE '%deposit%'))
    GROUP BY ALL
)
SELECT coalesce(t.hotel_id, f.hotel_id) AS hotel_id, coalesce(t.day, f.day) AS day, t.net AS till_net, f.net AS folio_net,
    coalesce(t.net, 0) - coalesce(f.net, 0) AS difference,
    CASE WHEN f.net IS NULL THEN 'till only' WHEN t.net IS NULL THEN 'folio only' ELSE 'both' END AS finding
FROM till_days t FULL JOIN folio_days f ON t.hotel_id = f.hotel_id AND t.day = f.day
