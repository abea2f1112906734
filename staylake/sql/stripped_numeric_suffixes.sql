WITH names AS (SELECT DISTINCT c.name AS name FROM (SELECT unnest(charges) AS c FROM folios))
SELECT name, CASE WHEN length(name) >= 6 AND regexp_matches(right(name, 6), '^[0-9]{6}$') AND right(name, 6) <> '000000'
                  THEN trim(left(name, length(name) - 7)) ELSE name END AS cleaned FROM names
