WITH fares AS (SELECT ride_id, city, if(isnan(fare_usd), NULL, fare_usd) AS fare_usd FROM rides)
SELECT
    *,
    CASE WHEN city IS NOT NULL THEN avg(fare_usd) OVER own_city END AS city_avg_fare,
    CASE WHEN city IS NOT NULL THEN coalesce(sum(fare_usd) OVER own_city, 0) END AS city_total_fare,
    fare_usd - city_avg_fare AS fare_above_city_avg
FROM fares
WINDOW own_city AS (PARTITION BY city)
