SELECT
    city,
    rider_rating,
    count(*) AS n_rides,
    avg(if(isnan(fare_usd), NULL, fare_usd)) AS mean_fare
FROM rides
GROUP BY ALL
