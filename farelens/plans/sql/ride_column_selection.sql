SELECT ride_id, rider_id, driver_id, city, rider_rating, if(isnan(fare_usd), NULL, fare_usd) AS fare
FROM rides
