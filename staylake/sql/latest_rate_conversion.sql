WITH fx AS (
    SELECT currency, year, month, min(rate) AS rate FROM fx_rates GROUP BY ALL
), period AS (
    SELECT max(year) AS y, max(month) AS m FROM fx
)
SELECT h.hotel_id, h.currency, p.y AS latest_year, p.m AS latest_month, f.rate AS latest_rate
FROM hotels h CROSS JOIN period p
LEFT JOIN fx f ON f.currency = h.currency AND f.year = p.y AND f.month = p.m
