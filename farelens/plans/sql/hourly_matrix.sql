SELECT
    city,
    nullif(count(*) FILTER (hour(pickup_at) = 0), 0) AS h00,
    nullif(count(*) FILTER (hour(pickup_at) = 1), 0) AS h01,
    nullif(count(*) FILTER (hour(pickup_at) = 2), 0) AS h02,
    nullif(count(*) FILTER (hour(pickup_at) = 3), 0) AS h03,
    nullif(count(*) FILTER (hour(pickup_at) = 4), 0) AS h04,
    nullif(count(*) FILTER (hour(pickup_at) = 5), 0) AS h05,
    nullif(count(*) FILTER (hour(pickup_at) = 6), 0) AS h06,
    nullif(count(*) FILTER (hour(pickup_at) = 7), 0) AS h07,
    nullif(count(*) FILTER (hour(pickup_at) = 8), 0) AS h08,
    nullif(count(*) FILTER (hour(pickup_at) = 9), 0) AS h09,
    nullif(count(*) FILTER (hour(pickup_at) = 10), 0) AS h10,
    nullif(count(*) FILTER (hour(pickup_at) = 11), 0) AS h11,
    nullif(count(*) FILTER (hour(pickup_at) = 12), 0) AS h12,
    nullif(count(*) FILTER (hour(pickup_at) = 13), 0) AS h13,
    nullif(count(*) FILTER (hour(pickup_at) = 14), 0) AS h14,
    nullif(count(*) FILTER (hour(pickup_at) = 15), 0) AS h15,
    nullif(count(*) FILTER (hour(pickup_at) = 16), 0) AS h16,
    nullif(count(*) FILTER (hour(pickup_at) = 17), 0) AS h17,
    nullif(count(*) FILTER (hour(pickup_at) = 18), 0) AS h18,
    nullif(count(*) FILTER (hour(pickup_at) = 19), 0) AS h19,
    nullif(count(*) FILTER (hour(pickup_at) = 20), 0) AS h20,
    nullif(count(*) FILTER (hour(pickup_at) = 21), 0) AS h21,
    nullif(count(*) FILTER (hour(pickup_at) = 22), 0) AS h22,
    nullif(count(*) FILTER (hour(pickup_at) = 23), 0) AS h23
FROM rides
WHERE city IS NOT NULL AND pickup_at IS NOT NULL
GROUP BY city
