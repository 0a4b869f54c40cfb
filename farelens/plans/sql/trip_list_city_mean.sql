WITH matches AS (
    SELECT
        rider_id,
        trips[1] AS first_trip,
        [t.fare FOR t IN trips IF t.city = 'Brell Harbor' AND t.fare IS NOT NULL] AS fares
    FROM rider_profiles
)
SELECT
    rider_id,
    coalesce(len(fares), 0)::INT AS n_matching,
    list_avg(fares) AS mean_fare,
    CASE WHEN len(fares) > 0 THEN {'low': list_min(fares), 'high': list_max(fares)} END
        AS fare_range,
    first_trip.city AS first_city,
    first_trip.fare AS first_fare
FROM matches
