SELECT rider_id, driver_id, count(*) AS n_rides
FROM rides
WHERE rider_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY rider_id, driver_id
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY count(*) DESC, driver_id) = 1
