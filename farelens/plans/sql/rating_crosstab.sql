SELECT
    city,
    count(*) FILTER (rider_rating = 1) AS n_1,
    count(*) FILTER (rider_rating = 2) AS n_2,
    count(*) FILTER (rider_rating = 3) AS n_3,
    count(*) FILTER (rider_rating = 4) AS n_4,
    count(*) FILTER (rider_rating = 5) AS n_5,
    avg(if(isnan(fare_usd), NULL, fare_usd)) FILTER (rider_rating = 1) AS fare_1,
    avg(if(isnan(fare_usd), NULL, fare_usd)) FILTER (rider_rating = 2) AS fare_2,
    avg(if(isnan(fare_usd), NULL, fare_usd)) FILTER (rider_rating = 3) AS fare_3,
    avg(if(isnan(fare_usd), NULL, fare_usd)) FILTER (rider_rating = 4) AS fare_4,
    avg(if(isnan(fare_usd), NULL, fare_usd)) FILTER (rider_rating = 5) AS fare_5
FROM rides
WHERE city IS NOT NULL AND rider_rating BETWEEN 1 AND 5
GROUP BY city
