WITH latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
)
SELECT id,
    CAST(CASE lower(status) WHEN 'checkedout' THEN 0 WHEN 'inhouse' THEN 0 WHEN 'canceled' THEN 2
         WHEN 'noshow' THEN 3 END AS INTEGER) AS history_code,
    CAST(CASE lower(status) WHEN 'checkedout' THEN 0 WHEN 'inhouse' THEN 0 WHEN 'canceled' THEN 2
         WHEN 'noshow' THEN 3 WHEN 'confirmed' THEN 0 END AS INTEGER) AS future_code
FROM latest
