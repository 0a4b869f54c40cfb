WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY treatment ORDER BY user_id) - 1 AS row_index
    FROM ab_test
    WHERE treatment IN (0, 1)
)
SELECT
    row_index,
    max(user_id) FILTER (treatment = 0) AS control_user_id,
    max(if(isnan(spend_usd), NULL, spend_usd)) FILTER (treatment = 0) AS control_spend,
    max(user_id) FILTER (treatment = 1) AS treated_user_id,
    max(if(isnan(spend_usd), NULL, spend_usd)) FILTER (treatment = 1) AS treated_spend
FROM numbered
GROUP BY row_index
