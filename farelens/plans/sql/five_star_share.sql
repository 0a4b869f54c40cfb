WITH shares AS (
    SELECT city, count(*) AS n_rides, count(*) FILTER (rider_rating = 5) / count(*) AS pct_5star
    FROM rides
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT *, (row_number() OVER (ORDER BY pct_5star DESC, city))::INT AS place
FROM shares
