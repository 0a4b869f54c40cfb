SELECT driver_id, count(*) AS n_fares, exp(avg(ln(fare_usd))) AS typical_fare
FROM rides
WHERE driver_id IS NOT NULL AND isfinite(fare_usd) AND fare_usd > 0
GROUP BY driver_id
