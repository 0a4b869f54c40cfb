SELECT
    city,
    count(*) AS n_rides,
    count(*) FILTER (isfinite(fare_usd)) AS n_fares,
    avg(fare_usd) FILTER (isfinite(fare_usd)) AS avg_fare,
    quantile_cont(fare_usd, 0.5) FILTER (isfinite(fare_usd)) AS median_fare,
    quantile_cont(fare_usd, 0.9) FILTER (isfinite(fare_usd)) AS p90_fare,
    avg(distance_mi) FILTER (isfinite(distance_mi)) AS avg_distance
FROM rides
WHERE city IS NOT NULL
GROUP BY city
