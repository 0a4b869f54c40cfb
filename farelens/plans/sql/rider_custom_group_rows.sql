SELECT rider_id, (row_number() OVER highest)::INT AS place, ride_id, fare_usd
FROM rides
WHERE rider_id IS NOT NULL AND NOT isnan(fare_usd)
WINDOW highest AS (PARTITION BY rider_id ORDER BY fare_usd DESC, ride_id)
QUALIFY place <= 5
