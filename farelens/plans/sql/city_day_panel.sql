WITH supply AS (
    SELECT
        city,
        pickup_at::DATE AS date,
        count(*) AS n_rides,
        count(DISTINCT driver_id) AS n_drivers,
        count(DISTINCT rider_id) AS n_riders,
        sum(fare_usd) FILTER (isfinite(fare_usd)) AS revenue,
        avg(fare_usd) FILTER (isfinite(fare_usd)) AS mean_fare
    FROM (SELECT DISTINCT ON (ride_id) * FROM rides)
    WHERE city IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY ALL
),
demand AS (
    SELECT
        city,
        requested_at::DATE AS date,
        count(*) AS n_requests,
        count(*) FILTER (accepted IN (0, 1)) AS n_decided,
        avg(accepted) FILTER (accepted IN (0, 1)) AS acceptance_rate
    FROM (SELECT DISTINCT ON (request_id) * FROM ride_requests)
    WHERE city IS NOT NULL AND requested_at IS NOT NULL
    GROUP BY ALL
),
cells AS (FROM supply FULL JOIN demand USING (city, date)),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM cells
)
SELECT
    city,
    date,
    coalesce(n_rides, 0) AS n_rides,
    coalesce(n_drivers, 0) AS n_drivers,
    coalesce(n_riders, 0) AS n_riders,
    coalesce(revenue, 0) AS revenue,
    mean_fare,
    coalesce(n_requests, 0) AS n_requests,
    coalesce(n_decided, 0) AS n_decided,
    acceptance_rate
FROM (FROM (SELECT DISTINCT city FROM cells), calendar) LEFT JOIN cells USING (city, date)
