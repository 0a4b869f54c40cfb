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
per_rider AS (
    SELECT
        rider_id,
        list(label ORDER BY position) AS labels,
        list(zone ORDER BY position) AS zones
    FROM mapping
    GROUP BY rider_id
)
SELECT
    rider_id,
    coalesce(len(p.labels), 0)::INT AS n_labels,
    coalesce(p.labels, []) AS labels,
    coalesce(p.zones, []) AS zones,
    coalesce(list_contains(p.labels, 'home'), false) AS has_home,
    CASE WHEN has_home THEN p.zones[list_position(p.labels, 'home')] ELSE 0 END AS home_zone
FROM rider_profiles LEFT JOIN per_rider p USING (rider_id)
