WITH x AS (SELECT 1), rules AS (
    SELECT priority, regexp_replace(pattern, '^\s+|\s+$', '', 'g') AS pattern, account FROM service_names
), clean_rules AS (
    SELECT * FROM rules WHERE length(pattern) > 0
)
SELECT priority, pattern, account FROM clean_rules
