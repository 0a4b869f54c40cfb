WITH r AS (
    SELECT * REPLACE (
        if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
        if(isnan(surge_mult), NULL, surge_mult) AS surge_mult,
        if(isnan(duration_min), NULL, duration_min) AS duration_min,
        if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
    )
    FROM rides
)
SELECT *
FROM r
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY ride_id) = 1
