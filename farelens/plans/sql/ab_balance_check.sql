WITH traits AS (
    SELECT rider_id, year(min(signup_date)) AS signup_year, max(is_minority) AS is_minority
    FROM riders
    GROUP BY rider_id
),
users AS (SELECT * FROM ab_test LEFT JOIN traits ON user_id = rider_id WHERE treatment IN (0, 1)),
stacked(treatment, variable, x) AS (
    SELECT treatment, 'spend_usd', CASE WHEN isfinite(spend_usd) THEN spend_usd END FROM users
    UNION ALL SELECT treatment, 'signup_year', signup_year FROM users
    UNION ALL SELECT treatment, 'is_minority', is_minority FROM users
)
SELECT treatment, variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM stacked
GROUP BY ALL
