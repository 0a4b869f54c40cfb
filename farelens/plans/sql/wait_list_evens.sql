-- 3037000499 is the largest number whose square fits in 64 bits.
WITH lists AS (
    SELECT
        rider_id,
        [w FOR w IN waits IF w IS NOT NULL] AS present,
        list_sort(list_distinct(waits)) AS members
    FROM rider_profiles
)
SELECT
    rider_id,
    [CASE WHEN abs(w::HUGEINT) <= 3037000499 THEN w * w END FOR w IN present] AS squares,
    [w FOR w IN members IF w % 2 = 0] AS distinct_evens,
    len([w FOR w IN present IF w % 2 != 0])::INT AS n_odd,
    list_contains(present, 3) AS has_three,
    CASE WHEN members IS NOT NULL THEN list_sort(list_distinct(members || [4])) END AS with_four,
    [
        {'wait': w, 'square': CASE WHEN abs(w::HUGEINT) <= 3037000499 THEN w * w END}
        FOR w IN members
    ] AS square_lookup
FROM lists
