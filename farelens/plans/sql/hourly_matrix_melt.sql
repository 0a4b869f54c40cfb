WITH counts AS (
    SELECT city, hour(pickup_at) AS hour, count(*) AS n_rides
    FROM rides
    WHERE city IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY ALL
),
grid AS (SELECT city, unnest(range(24)) AS hour FROM (SELECT DISTINCT city FROM counts))
SELECT city, hour::INT AS hour, n_rides
FROM grid LEFT JOIN counts USING (city, hour)
