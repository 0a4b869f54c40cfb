WITH lines AS (
    SELECT
        driver_id,
        count(*) AS n,
        count(DISTINCT distance_mi) > 1 AS has_line,
        count(DISTINCT fare_usd) > 1 AS fares_vary,
        regr_intercept(fare_usd, distance_mi) AS intercept,
        regr_slope(fare_usd, distance_mi) AS slope,
        regr_r2(fare_usd, distance_mi) AS r_squared
    FROM rides
    WHERE driver_id IS NOT NULL AND isfinite(fare_usd) AND isfinite(distance_mi)
    GROUP BY driver_id
)
SELECT
    driver_id,
    n,
    CASE WHEN has_line THEN intercept END AS intercept,
    CASE WHEN has_line THEN slope END AS slope,
    CASE WHEN has_line AND fares_vary THEN r_squared END AS r_squared
FROM lines
