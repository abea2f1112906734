WITH x AS (SELECT 1), rules AS (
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
)
SELECT name, canonical, CAST(priority AS INTEGER) AS priority FROM canonical
