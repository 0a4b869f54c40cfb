SELECT
    ride_id,
    if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
    if(isnan(duration_min), NULL, duration_min) AS duration_min,
    nullif(distance_mi / (nullif(duration_min, 0) / 60), 'NaN') AS mph
FROM rides
