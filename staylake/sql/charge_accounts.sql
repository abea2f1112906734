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
), rules AS (
    SELECT priority, regexp_replace(pattern, '^\s+|\s+$', '', 'g') AS pattern, account FROM service_names
), clean_rules AS (
    SELECT * FROM rules WHERE length(pattern) > 0
), names AS (
    SELECT DISTINCT c.name AS name FROM (SELECT unnest(charges) AS c FROM folios) WHERE c.name IS NOT NULL
), matches AS (
    SELECT n.name, r.pattern, r.priority FROM names n JOIN clean_rules r
      ON lower(n.name) LIKE '%' || replace(replace(lower(r.pattern), '\', '\\'), '_', '\_') || '%' ESCAPE '\'
), canonical AS (
    SELECT n.name, coalesce(arg_max(m.pattern, m.priority), n.name) AS canonical, max(m.priority) AS priority
    FROM names n LEFT JOIN matches m ON n.name = m.name GROUP BY n.name
), by_pattern AS (
    SELECT lower(pattern) AS pattern_key, min(account) AS rule_account FROM clean_rules
    WHERE account IS NOT NULL GROUP BY 1
), short AS (
    SELECT DISTINCT account FROM revenue_accounts WHERE short_form
), classified AS (
    SELECT l.*, coalesce(c.canonical, l.name) AS canonical,
        coalesce(CASE WHEN l.account = '0' THEN coalesce(b.rule_account, '0') ELSE l.account END, l.account) AS acct1
    FROM lines l LEFT JOIN canonical c ON l.name = c.name
    LEFT JOIN by_pattern b ON lower(coalesce(c.canonical, l.name)) = b.pattern_key
), prefixed AS (
    SELECT c.*, CASE WHEN s.account IS NOT NULL THEN '1' || c.acct1 ELSE c.acct1 END AS acct2
    FROM classified c LEFT JOIN short s ON c.acct1 = s.account
), final AS (
    SELECT *, CASE WHEN lower(owner_id) LIKE '%-fb2%' THEN '102206'
                   WHEN lower(owner_id) LIKE '%-sp2%' THEN '106025' ELSE acct2 END AS final_account
    FROM prefixed
)
SELECT folio_id, charge_id, owner_id, canonical, final_account AS account FROM final
