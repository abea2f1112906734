WITH sales AS (
    SELECT DISTINCT ON (transaction_id) * FROM pos_transactions
), tills AS (
    SELECT pos_id, arg_min(hotel_id, hotel_id) AS hotel_id, arg_min(pos_launch, hotel_id) AS pos_launch
    FROM hotels WHERE pos_id IS NOT NULL GROUP BY pos_id
)
SELECT t.hotel_id, CAST(s.sold_at AS DATE) AS day, CAST(sum(s.net) AS DECIMAL(18, 8)) AS net
FROM sales s JOIN tills t ON s.pos_id = t.pos_id
WHERE s.payment_type IS NOT NULL AND s.payment_type NOT IN (10, 11) AND t.pos_launch IS NOT NULL
  AND CAST(s.sold_at AS DATE) >= t.pos_launch
GROUP BY ALL
