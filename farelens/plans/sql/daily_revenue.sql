WITH days AS (
    SELECT
        pickup_at::DATE AS date,
        sum(if(isnan(fare_usd), NULL, fare_usd)) AS revenue,
        count(*) AS n_rides
    FROM rides
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days
)
SELECT date, coalesce(revenue, 0) AS revenue, coalesce(n_rides, 0) AS n_rides
FROM calendar LEFT JOIN days USING (date)
