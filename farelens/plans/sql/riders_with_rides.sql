SELECT *
FROM riders p
WHERE EXISTS (SELECT 1 FROM rides r WHERE r.rider_id = p.rider_id)
