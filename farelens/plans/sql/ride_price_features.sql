WITH r AS (
    SELECT
        ride_id,
        if(isnan(fare_usd), NULL, fare_usd) AS fare,
        if(isnan(distance_mi), NULL, distance_mi) AS miles
    FROM rides
)
SELECT
    ride_id,
    nullif(fare / nullif(miles, 0), 'NaN') AS fare_per_mile,
    round_even(fare_per_mile * 100, 0) / 100 AS rate_rounded,
    CASE WHEN fare > 0 THEN ln(fare) END AS log_fare,
    CASE WHEN miles < 0.3 THEN 0.3 ELSE miles END AS distance_floored,
    CASE WHEN miles > 10 THEN 1 ELSE 0 END AS is_long_trip,
    CASE WHEN fare > 30 THEN 'premium' ELSE 'standard' END AS price_tier,
    CASE
        WHEN fare < 10 THEN 'cheap'
        WHEN fare < 25 THEN 'medium'
        WHEN fare >= 25 THEN 'premium'
        ELSE 'other'
    END AS tier
FROM r
