WITH months AS (
    SELECT driver_id, date_trunc('month', pickup_at) AS month, count(*) AS n_rides
    FROM rides
    WHERE driver_id IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT driver_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM months
    GROUP BY driver_id
)
SELECT driver_id, last_day(month) AS month_end, coalesce(n_rides, 0) AS n_rides
FROM calendar LEFT JOIN months USING (driver_id, month)
