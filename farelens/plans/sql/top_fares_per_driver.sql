WITH fares AS (
    SELECT driver_id, ride_id, if(isnan(fare_usd), NULL, fare_usd) AS fare_usd FROM rides
)
SELECT driver_id, (row_number() OVER highest)::INT AS place, ride_id, fare_usd
FROM fares
WHERE driver_id IS NOT NULL
WINDOW highest AS (PARTITION BY driver_id ORDER BY fare_usd DESC NULLS LAST, ride_id)
QUALIFY place <= 3
