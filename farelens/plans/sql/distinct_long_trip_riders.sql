SELECT rider_id, row_number() OVER (ORDER BY rider_id) - 1 AS row_index
FROM rides
WHERE rider_id IS NOT NULL AND if(isnan(distance_mi), NULL, distance_mi) > 10
GROUP BY rider_id
