WITH latest_runs AS (
    SELECT property_id, date, kind, arg_max("count", fetched_at) AS n FROM maintenance_counts GROUP BY ALL
), maintenance AS (
    SELECT property_id, date,
        CAST(coalesce(max(n) FILTER (WHERE kind = 'OutOfService'), 0) AS INTEGER) AS out_of_service,
        CAST(coalesce(max(n) FILTER (WHERE kind = 'OutOfOrder'), 0) AS INTEGER) AS out_of_order,
        CAST(coalesce(max(n) FILTER (WHERE kind = 'OutOfInventory'), 0) AS INTEGER) AS out_of_inventory
    FROM latest_runs GROUP BY ALL
)
SELECT * FROM maintenance
