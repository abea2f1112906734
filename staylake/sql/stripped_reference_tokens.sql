WITH names AS (SELECT DISTINCT c.name AS name FROM (SELECT unnest(charges) AS c FROM folios))
SELECT name, regexp_replace(name, ' IB [0-9]+', '', 'g') AS cleaned FROM names
