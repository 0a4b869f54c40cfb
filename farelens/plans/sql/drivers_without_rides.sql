SELECT *
FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.driver_id = d.driver_id)
