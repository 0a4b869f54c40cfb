SELECT city, round_even(avg(if(isnan(fare_usd), NULL, fare_usd)) * 100, 0) / 100 AS mean_fare
FROM rides
WHERE city IS NOT NULL AND isodow(pickup_at) <= 5 AND hour(pickup_at) IN (7, 8)
GROUP BY city
