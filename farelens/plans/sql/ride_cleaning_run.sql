WITH checked AS (
    SELECT
        ride_id,
        row_number() OVER (PARTITION BY ride_id) > 1 AS is_copy,
        [name FOR name IN [
            if(city IS NOT NULL, NULL, 'city'),
            if(isfinite(distance_mi), NULL, 'distance_mi'),
            if(driver_id IN (SELECT driver_id FROM drivers), NULL, 'driver_id'),
            if(isfinite(duration_min), NULL, 'duration_min'),
            if(isfinite(fare_usd), NULL, 'fare_usd'),
            if(neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods), NULL, 'neighborhood_id'),
            if(pickup_at IS NOT NULL, NULL, 'pickup_at'),
            if(rider_id IN (SELECT rider_id FROM riders), NULL, 'rider_id'),
            if(isfinite(surge_mult), NULL, 'surge_mult')
        ] IF name IS NOT NULL] AS faults
    FROM rides
)
SELECT
    ride_id,
    CASE WHEN is_copy THEN 'copy' WHEN len(faults) = 0 THEN 'kept' ELSE 'rejected' END AS status,
    faults
FROM checked
