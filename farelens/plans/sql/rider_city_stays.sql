WITH placed AS MATERIALIZED (
    SELECT
        * REPLACE (
            if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
            if(isnan(surge_mult), NULL, surge_mult) AS surge_mult,
            if(isnan(duration_min), NULL, duration_min) AS duration_min,
            if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
        ),
        row_number() OVER (PARTITION BY rider_id ORDER BY pickup_at, ride_id) AS place
    FROM rides
    WHERE rider_id IS NOT NULL AND city IS NOT NULL AND pickup_at IS NOT NULL
),
marked AS (
    SELECT *, city IS DISTINCT FROM lag(city) OVER (PARTITION BY rider_id ORDER BY place) AS opens
    FROM placed
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY rider_id ORDER BY place))::BIGINT AS stay
    FROM marked
)
SELECT
    * EXCLUDE (place, opens),
    count(*) OVER (PARTITION BY rider_id, stay) AS n_rides,
    max(pickup_at) OVER (PARTITION BY rider_id, stay) AS last_pickup_at
FROM numbered
QUALIFY opens
