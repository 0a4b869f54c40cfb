WITH cells AS (
    SELECT 'rides' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM (
            SELECT * REPLACE (
                if(isnan(distance_mi), NULL, distance_mi) AS distance_mi,
                if(isnan(surge_mult), NULL, surge_mult) AS surge_mult,
                if(isnan(duration_min), NULL, duration_min) AS duration_min,
                if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
            ) FROM rides
        )) ON COLUMNS(* EXCLUDE (n_rows))
    )
    UNION ALL SELECT 'drivers', * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM drivers)
        ON COLUMNS(* EXCLUDE (n_rows))
    )
    UNION ALL SELECT 'riders', * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM riders)
        ON COLUMNS(* EXCLUDE (n_rows))
    )
    UNION ALL SELECT 'ab_test', * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM (
            SELECT * REPLACE (if(isnan(spend_usd), NULL, spend_usd) AS spend_usd) FROM ab_test
        )) ON COLUMNS(* EXCLUDE (n_rows))
    )
)
SELECT
    cells.table_name,
    column_name,
    (ordinal_position - 1)::INT AS column_index,
    CASE
        WHEN data_type LIKE '%INT%' THEN 'integer'
        WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'float'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
        WHEN data_type = 'VARCHAR' THEN 'string'
        ELSE lower(data_type)
    END AS kind,
    n_rows,
    (count(*) OVER (PARTITION BY cells.table_name))::INT AS n_columns,
    n_rows - value AS n_missing
FROM cells
JOIN information_schema.columns c ON c.table_name = cells.table_name AND column_name = name
