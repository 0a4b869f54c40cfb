WITH signups AS (
    SELECT city, signup_date, 'drivers' AS source FROM drivers
    UNION ALL
    SELECT city, signup_date, 'riders' FROM riders
)
SELECT
    city,
    signup_date,
    nullif(count(*) FILTER (source = 'drivers'), 0) AS n_drivers,
    nullif(count(*) FILTER (source = 'riders'), 0) AS n_riders
FROM signups
GROUP BY ALL
