WITH r AS (
    SELECT * REPLACE (
        if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
        if(isnan(surge_mult), NULL, surge_mult) AS surge_mult,
        if(isnan(duration_min), NULL, duration_min) AS duration_min,
        if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
    )
    FROM rides
)
SELECT
    r.*,
    d.driver_id AS driver_driver_id,
    d.signup_date AS driver_signup_date,
    d.gender AS driver_gender,
    d.city AS driver_city,
    p.rider_id AS rider_rider_id,
    p.signup_date AS rider_signup_date,
    p.city AS rider_city,
    p.is_minority AS rider_is_minority
FROM r
LEFT JOIN drivers d ON r.driver_id = d.driver_id
LEFT JOIN riders p ON r.rider_id = p.rider_id
