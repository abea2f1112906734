WITH x AS (SELECT 1), latest AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id ORDER BY CAST(modified AS TIMESTAMPTZ) DESC) AS version_rank
        FROM reservations r)
    WHERE version_rank = 1
), changed AS (
    SELECT id FROM latest
    WHERE CAST(modified AS TIMESTAMPTZ) >= TIMESTAMPTZ '2025-06-27 00:00:00+00'
      AND lower(status) IN ('inhouse', 'checkedout')
)
SELECT DISTINCT f.id AS folio_id, split_part(f.id, '-', 1) || '-' || split_part(f.id, '-', 2) AS reservation_id
FROM folios f JOIN changed c ON c.id = split_part(f.id, '-', 1) || '-' || split_part(f.id, '-', 2)
WHERE f.kind = 'reservation' AND strpos(f.id, '-') > 0
