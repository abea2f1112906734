WITH names AS (SELECT DISTINCT c.name AS name FROM (SELECT unnest(charges) AS c FROM folios))
SELECT name, coalesce(CASE upper(name)
    WHEN 'P2C' THEN 'Summit Suite' WHEN 'J2C' THEN 'Junior Suite' WHEN 'G2D' THEN 'Grand Deluxe Double Room'
    WHEN 'S2C' THEN 'Loft Suite' WHEN 'F4C' THEN 'Family Room Comfort' WHEN 'E2D' THEN 'Double Room Deluxe'
    WHEN 'C2D' THEN 'Double Room Comfort' WHEN 'F3D' THEN 'Family Room Superior' WHEN 'F4D' THEN 'Family Room Superior'
    WHEN 'F4E' THEN 'Family Room Deluxe' WHEN 'S4E' THEN 'Family Suite Sonnenalpe' WHEN 'S4D' THEN 'Family Suite Superior'
    WHEN 'S4C' THEN 'Family Suite Comfort' END, name) AS cleaned FROM names
