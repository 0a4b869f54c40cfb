-- City effects are removed by demeaning, which leaves two slopes to solve for.
WITH net AS (
    SELECT
        ride_id,
        city,
        fare_usd,
        fare_usd - avg(fare_usd) OVER own_city AS y,
        distance_mi - avg(distance_mi) OVER own_city AS a,
        duration_min - avg(duration_min) OVER own_city AS b
    FROM rides
    WHERE city IS NOT NULL
        AND isfinite(fare_usd) AND isfinite(distance_mi) AND isfinite(duration_min)
    WINDOW own_city AS (PARTITION BY city)
),
net_of_distance AS (
    SELECT * REPLACE (
        y - a * regr_slope(y, a) OVER () AS y,
        b - a * regr_slope(b, a) OVER () AS b
    )
    FROM net
),
errors AS (SELECT *, y - b * regr_slope(y, b) OVER () AS residual FROM net_of_distance)
SELECT ride_id, city, fare_usd, fare_usd - residual AS fitted, residual
FROM errors
