WITH sides(join_name, side, id) AS (
    SELECT 'rides_drivers', 'left', driver_id FROM rides
    UNION ALL SELECT 'rides_drivers', 'right', driver_id FROM drivers
    UNION ALL SELECT 'rides_riders', 'left', rider_id FROM rides
    UNION ALL SELECT 'rides_riders', 'right', rider_id FROM riders
    UNION ALL SELECT 'profiles_rides', 'left', rider_id FROM rider_profiles
    UNION ALL SELECT 'profiles_rides', 'right', rider_id FROM rides
),
repeats AS (SELECT join_name, side FROM sides GROUP BY join_name, side, id HAVING count(*) > 1),
sizes(join_name, inner_rows) AS (
    SELECT 'rides_drivers', count(*) FROM rides JOIN drivers USING (driver_id)
    UNION ALL SELECT 'rides_riders', count(*) FROM rides JOIN riders USING (rider_id)
    UNION ALL SELECT 'profiles_rides', count(*) FROM rider_profiles JOIN rides USING (rider_id)
),
figures AS (
    SELECT
        join_name,
        unnest(['one_to_one', 'one_to_many', 'many_to_one', 'many_to_many']) AS mode,
        count(*) FILTER (side = 'left') AS left_repeated_keys,
        count(*) FILTER (side = 'right') AS right_repeated_keys,
        inner_rows
    FROM sizes LEFT JOIN repeats USING (join_name)
    GROUP BY join_name, inner_rows
)
SELECT
    *,
    (mode LIKE 'many%' OR left_repeated_keys = 0)
        AND (mode LIKE '%many' OR right_repeated_keys = 0) AS passes
FROM figures
