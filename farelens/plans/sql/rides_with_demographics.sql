SELECT
    ride_id,
    neighborhood_id,
    r.city AS city_x,
    if(isnan(fare_usd), NULL, fare_usd) AS fare_usd,
    if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
    n.city AS city_y,
    neighborhood_name,
    if(isnan(pct_minority), NULL, pct_minority) AS pct_minority
FROM rides r JOIN neighborhoods n USING (neighborhood_id)
