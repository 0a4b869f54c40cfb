SELECT
    d.driver_id,
    signup_date,
    gender,
    ride_id,
    pickup_at,
    if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
FROM drivers d
LEFT JOIN rides r
    ON r.driver_id = d.driver_id
    AND pickup_at >= TIMESTAMP '2025-12-01'
    AND pickup_at < TIMESTAMP '2025-12-08'
