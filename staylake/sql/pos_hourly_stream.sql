WITH sales AS (
    SELECT DISTINCT ON (transaction_id) * FROM pos_transactions
)
SELECT pos_id, date_trunc('hour', sold_at) AS window_start, date_trunc('hour', sold_at) + INTERVAL 1 HOUR AS window_end,
    count(*) AS transactions, CAST(sum(net) AS DECIMAL(18, 8)) AS net
FROM sales GROUP BY ALL
