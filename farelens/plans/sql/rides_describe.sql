WITH stacked(column_name, x) AS (
    SELECT 'distance_mi', distance_mi FROM rides
    UNION ALL SELECT 'surge_mult', surge_mult FROM rides
    UNION ALL SELECT 'rider_rating', rider_rating FROM rides
    UNION ALL SELECT 'duration_min', duration_min FROM rides
    UNION ALL SELECT 'fare_usd', fare_usd FROM rides
),
measures(column_name) AS (
    VALUES ('distance_mi'), ('surge_mult'), ('rider_rating'), ('duration_min'), ('fare_usd')
)
SELECT
    column_name,
    count(x) AS n,
    coalesce(sum(x), 0) AS total,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS maximum
FROM measures LEFT JOIN (SELECT * FROM stacked WHERE isfinite(x)) USING (column_name)
GROUP BY column_name
