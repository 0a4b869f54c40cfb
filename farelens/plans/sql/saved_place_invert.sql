WITH entries AS (
    SELECT rider_id, unnest(places) AS place, generate_subscripts(places, 1) AS saved
    FROM rider_profiles
),
mapping AS (
    SELECT
        rider_id,
        place.label AS label,
        min(saved) AS position,
        last(place.zone ORDER BY saved) AS zone
    FROM entries
    WHERE place.label IS NOT NULL
    GROUP BY rider_id, place.label
),
zoned AS (SELECT * FROM mapping WHERE zone IS NOT NULL)
SELECT rider_id, zone, arg_max(label, position) AS label, count(*)::INT AS n_labels
FROM zoned
GROUP BY rider_id, zone
