WITH homes AS (
    SELECT driver_id, first(city ORDER BY ride_id) AS city
    FROM rides
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
),
means AS (
    SELECT driver_id, city, avg(if(isnan(fare_usd), NULL, fare_usd)) AS avg_fare
    FROM rides
    WHERE driver_id IS NOT NULL
    GROUP BY ALL
),
peers AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY city) AS n_peers,
        row_number() OVER by_mean / n_peers AS percentile
    FROM means
    WINDOW by_mean AS (PARTITION BY city ORDER BY round(avg_fare, 9) NULLS LAST, driver_id)
)
SELECT * FROM homes LEFT JOIN peers USING (driver_id, city)
