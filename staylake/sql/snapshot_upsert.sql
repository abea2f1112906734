WITH versions AS (
    SELECT id, status, TRY_CAST(substr(departure, 1, 10) AS DATE) AS departure,
        TRY_CAST(substr(modified, 1, 10) AS DATE) AS import_date, CAST(modified AS TIMESTAMPTZ) AS m
    FROM reservations
)
SELECT id, import_date, arg_max(status, m) AS status, arg_max(departure, m) AS departure
FROM versions GROUP BY id, import_date
