SELECT city, (dense_rank() OVER highest)::INT AS fare_rank, ride_id, fare_usd
FROM rides
WHERE city IS NOT NULL AND NOT isnan(fare_usd)
WINDOW highest AS (PARTITION BY city ORDER BY fare_usd DESC)
QUALIFY fare_rank <= 5
