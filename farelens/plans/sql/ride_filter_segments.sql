WITH r AS (
    SELECT
        ride_id,
        city,
        if(isnan(fare_usd), NULL, fare_usd) AS fare_usd,
        if(isnan(distance_mi), NULL, distance_mi) AS distance_mi
    FROM rides
)
SELECT 'short_expensive' AS segment, * FROM r WHERE fare_usd > 20 AND distance_mi < 5
UNION ALL SELECT 'premium_or_long', * FROM r WHERE fare_usd > 30 OR distance_mi > 10
UNION ALL SELECT 'listed_cities', * FROM r WHERE city IN ('Brell Harbor', 'Caldrith')
UNION ALL SELECT 'other_cities', * FROM r WHERE city IS DISTINCT FROM 'Brell Harbor'
UNION ALL SELECT 'missing_fare', * FROM r WHERE fare_usd IS NULL
