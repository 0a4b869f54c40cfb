SELECT
    driver_id,
    count(*) AS n_rides,
    avg(fare_usd) FILTER (isfinite(fare_usd)) AS avg_fare,
    quantile_cont(fare_usd, 0.9) FILTER (isfinite(fare_usd)) AS p90_fare
FROM rides
WHERE driver_id IS NOT NULL
GROUP BY driver_id
