SELECT
    city,
    dayname(pickup_at) AS weekday,
    count(*) AS n_rides,
    avg(if(isnan(fare_usd), NULL, fare_usd)) AS avg_fare,
    avg(CASE WHEN if(isnan(fare_usd), NULL, fare_usd) > 0 THEN ln(fare_usd) END) AS avg_log
FROM rides
WHERE city IS NOT NULL AND pickup_at IS NOT NULL
GROUP BY ALL
