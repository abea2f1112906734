WITH names AS (SELECT DISTINCT c.name AS name FROM (SELECT unnest(charges) AS c FROM folios))
SELECT name, CASE WHEN lower(name) LIKE '%local tax%' THEN 'Local Tax'
                  WHEN lower(name) LIKE '%voucher 0%' THEN 'Voucher 0%' ELSE name END AS label FROM names
