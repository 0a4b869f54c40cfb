WITH rates AS (
    SELECT
        CASE WHEN NOT isnan(pct_minority) AND pct_minority >= 0.5 THEN 1 ELSE 0 END
            AS high_minority,
        CASE WHEN isfinite(fare_usd) AND isfinite(distance_mi)
            THEN fare_usd / nullif(distance_mi, 0) END AS rate
    FROM rides JOIN neighborhoods USING (neighborhood_id)
)
SELECT
    high_minority,
    count(rate) AS n,
    avg(rate) AS mean,
    quantile_cont(rate, 0.5) AS median,
    stddev_samp(rate) AS std
FROM rates
GROUP BY high_minority
