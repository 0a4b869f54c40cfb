SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS place, city, count(*) AS n_rides
FROM rides
WHERE city IS NOT NULL AND pickup_at >= TIMESTAMP '2025-12-02'
GROUP BY city
QUALIFY place <= 3
