WITH fares AS (SELECT ride_id, city, if(isnan(fare_usd), NULL, fare_usd) AS fare_usd FROM rides)
SELECT
    *,
    CASE WHEN city IS NOT NULL AND fare_usd IS NOT NULL THEN dense_rank() OVER w END AS fare_rank
FROM fares
WINDOW w AS (PARTITION BY city ORDER BY fare_usd DESC NULLS LAST)
