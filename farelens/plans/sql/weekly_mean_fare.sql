WITH weeks AS (
    SELECT
        date_trunc('week', pickup_at)::DATE + 6 AS week_end,
        avg(if(isnan(fare_usd), NULL, fare_usd)) AS mean_fare,
        count(if(isnan(fare_usd), NULL, fare_usd)) AS n_fares
    FROM rides
    WHERE pickup_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM weeks
)
SELECT week_end, mean_fare, coalesce(n_fares, 0) AS n_fares
FROM calendar LEFT JOIN weeks USING (week_end)
