WITH users AS (
    SELECT treatment, spend_usd FROM ab_test WHERE treatment IN (0, 1) AND isfinite(spend_usd)
),
boxes AS (
    SELECT
        treatment,
        quantile_cont(spend_usd, 0.25) AS q1,
        quantile_cont(spend_usd, 0.5) AS median,
        quantile_cont(spend_usd, 0.75) AS q3
    FROM users
    GROUP BY treatment
),
fenced AS (
    SELECT *, greatest(q1 - spend_usd, spend_usd - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM users JOIN boxes USING (treatment)
)
SELECT
    treatment,
    count(*) AS n,
    q1,
    median,
    q3,
    least(min(spend_usd) FILTER (inside), q1) AS whisker_low,
    greatest(max(spend_usd) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY treatment, q1, median, q3
