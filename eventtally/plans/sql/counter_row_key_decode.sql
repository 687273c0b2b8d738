-- Each stored row key split by position into bucket and type.
WITH keys AS (SELECT DISTINCT row_key FROM counter_cells),
checked AS (
    SELECT
        row_key,
        coalesce(
            length(row_key) >= 24
            AND substr(row_key, 24, 1) = ':'
            AND regexp_full_match(substr(row_key, 1, 23), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00\.000')
            AND try_strptime(substr(row_key, 1, 16), '%Y-%m-%dT%H:%M') IS NOT NULL,
            false
        ) AS well_formed
    FROM keys
)
SELECT
    row_key,
    well_formed,
    CASE WHEN well_formed THEN substr(row_key, 1, 23) END AS bucket,
    CASE WHEN well_formed THEN substr(row_key, 25) END AS type
FROM checked
