WITH RECURSIVE used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ride, dense_rank() OVER (ORDER BY city) AS level
    FROM rides
    WHERE driver_id IS NOT NULL AND city IS NOT NULL AND isfinite(fare_usd + distance_mi)
),
-- Term 0 is the fare, the last is the distance, and those between are the cities.
slope AS (SELECT coalesce(max(level), 0) + 1 AS term FROM used),
terms AS (SELECT unnest(generate_series(0, term)) AS term FROM slope),
design AS MATERIALIZED (
    SELECT ride, term, raw, raw - favg(raw) OVER (PARTITION BY driver_id, term) AS value
    FROM (
        SELECT
            *,
            CASE term WHEN 0 THEN fare_usd WHEN (FROM slope) THEN distance_mi
                ELSE (term = level)::DOUBLE END AS raw
        FROM used, terms
    )
    QUALIFY value <> 0
),
gram AS (
    SELECT i, j, coalesce(v, 0) AS v, size
    FROM (FROM terms AS a(i), terms AS b(j)) LEFT JOIN (
        SELECT a.term AS i, b.term AS j, fsum(a.value * b.value) AS v, sum(a.raw * b.raw) AS size
        FROM design AS a JOIN design AS b USING (ride)
        GROUP BY ALL
    ) USING (i, j)
),
-- Sweeping out the terms in order leaves their coefficients in column 0, and minus the inverse.
-- A term that earlier ones determine has no pivot, and is set to zero.
swept(step, i, j, v, size) AS (
    SELECT 1, i, j, v, size FROM gram
    UNION ALL
    SELECT
        step + 1, i, j,
        CASE
            WHEN head IS NULL THEN if(step IN (i, j), 0, v)
            WHEN i = step AND j = step THEN -1 / head
            WHEN step IN (i, j) THEN v / head
            ELSE v - in_row * in_column / head
        END,
        size
    FROM (
        SELECT
            *,
            max(v) FILTER (i = step AND j = step AND v > 1e-10 * size) OVER () AS head,
            max(v) FILTER (j = step) OVER (PARTITION BY i) AS in_row,
            max(v) FILTER (i = step) OVER (PARTITION BY j) AS in_column
        FROM swept
        WHERE step <= (SELECT max(term) FROM terms)
    )
),
solved AS MATERIALIZED (FROM swept WHERE step > (SELECT max(term) FROM terms)),
misses AS (
    SELECT
        ride,
        sum(value * if(i = 0, 1, -v)) FILTER (j = 0) AS residual,
        sum(value * -v) FILTER (i > 0 AND j > 0) AS influence
    FROM design JOIN solved ON term = i
    WHERE j = 0 OR j = (FROM slope)
    GROUP BY ride
),
fit AS (
    SELECT
        max(nullif(-v, 0)) FILTER (i = j AND i = (FROM slope)) AS inverse,
        if(inverse IS NULL, NULL, max(v) FILTER (j = 0 AND i = (FROM slope))) AS coef,
        count(*) FILTER (i = j AND i > 0 AND v <> 0) AS rank
    FROM solved
),
drivers AS (
    SELECT count(*) AS n_drivers, sum(score * score) AS scores, sum(squares) AS ssr
    FROM (
        SELECT sum(influence * residual) AS score, sum(residual * residual) AS squares
        FROM used LEFT JOIN misses USING (ride)
        GROUP BY driver_id
    )
),
counts AS (SELECT count(*) AS n, count(DISTINCT city) AS n_cities FROM used)
SELECT
    coef,
    sqrt(inverse * ssr / degrees) AS se_classical,
    sqrt(sign(inverse) * scores * n_drivers / nullif(n_drivers - 1, 0) * (n - 1) / degrees)
        AS se_cluster,
    n,
    n_drivers,
    n_cities,
    n_drivers + rank AS design_rank
FROM (SELECT *, nullif(n - n_drivers - rank, 0) AS degrees FROM fit, drivers, counts)
