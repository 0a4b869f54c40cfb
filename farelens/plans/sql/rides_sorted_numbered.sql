WITH fares AS (SELECT ride_id, city, if(isnan(fare_usd), NULL, fare_usd) AS fare_usd FROM rides)
SELECT row_number() OVER whole_table - 1 AS row_index, *
FROM fares
WINDOW whole_table AS (ORDER BY city NULLS LAST, fare_usd DESC NULLS LAST, ride_id)
