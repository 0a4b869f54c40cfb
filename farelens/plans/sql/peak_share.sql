WITH counts AS (
    SELECT city, count(*) AS n_rides, count(*) FILTER (hour(pickup_at) IN (7, 8, 17, 18)) AS n_peak
    FROM rides
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT *, round_even(n_peak / n_rides * 1000, 0) / 1000 AS peak_share
FROM counts
