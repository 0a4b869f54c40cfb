SELECT
    rider_id,
    len(waits)::INT AS n_waits,
    waits[1] AS first_wait,
    waits[-1] AS last_wait,
    waits[1:3] AS first_three,
    waits[2:3] AS middle,
    waits[greatest(len(waits) - 1, 1):] AS last_two,
    CASE WHEN waits IS NOT NULL THEN list_append(waits, 6) END AS appended
FROM rider_profiles
