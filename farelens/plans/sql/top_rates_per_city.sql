WITH rated AS (
    SELECT
        city,
        ride_id,
        if(isnan(fare_usd), NULL, fare_usd) AS fare_usd,
        if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
        nullif(fare_usd / nullif(distance_mi, 0), 'NaN') AS fare_per_mile
    FROM rides
    WHERE city IS NOT NULL
)
SELECT city, (row_number() OVER dearest)::INT AS place, * EXCLUDE (city)
FROM rated
WINDOW dearest AS (PARTITION BY city ORDER BY fare_per_mile DESC NULLS LAST, ride_id)
QUALIFY place <= 5
