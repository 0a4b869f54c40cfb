WITH years AS (
    SELECT rider_id, count(*) AS n_rides, count(*) FILTER (rider_rating = 5) / count(*) AS share
    FROM rides
    WHERE rider_id IS NOT NULL AND year(pickup_at) = 2025
    GROUP BY rider_id
)
SELECT
    rider_id,
    n_rides,
    format('Rider {} took {:,} rides last year ({:.1f}/month)', rider_id, n_rides, n_rides / 12)
        AS label,
    format('{:.1f}%', share * 100) AS five_star_label
FROM years
