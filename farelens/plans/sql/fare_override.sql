WITH r AS (
    SELECT * REPLACE (
        if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
        if(isnan(surge_mult), NULL, surge_mult) AS surge_mult,
        if(isnan(duration_min), NULL, duration_min) AS duration_min,
        if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
    )
    FROM rides
)
SELECT * REPLACE (
    CASE WHEN city = 'Brell Harbor' THEN 0 ELSE fare_usd END AS fare_usd,
    CASE WHEN distance_mi > 10 THEN surge_mult + 0.05 ELSE surge_mult END AS surge_mult
)
FROM r
