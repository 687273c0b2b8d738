-- Every key of the store's cf1 counter cells, with the newest value of each
-- qualifier and the first reason it cannot be imported (NULL when valid).
WITH cells AS (
    SELECT row_key, qualifier, decode(arg_max(value, version_ts)) AS v
    FROM counter_cells
    WHERE family = 'cf1' AND qualifier IN ('EventType', 'CreatedAt', 'UpdatedAt', 'Count')
    GROUP BY row_key, qualifier
),
keyed AS (
    SELECT
        row_key,
        max(v) FILTER (WHERE qualifier = 'Count') AS count_text,
        max(v) FILTER (WHERE qualifier = 'CreatedAt') AS created_text,
        max(v) FILTER (WHERE qualifier = 'UpdatedAt') AS updated_text
    FROM cells
    GROUP BY row_key
),
typed AS (
    SELECT
        row_key,
        length(row_key) >= 24
            AND substr(row_key, 24, 1) = ':'
            AND regexp_full_match(substr(row_key, 1, 23), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00\.000')
            AND try_strptime(substr(row_key, 1, 16), '%Y-%m-%dT%H:%M') IS NOT NULL AS key_ok,
        count_text,
        CASE WHEN regexp_full_match(count_text, '[0-9]{1,18}') THEN CAST(count_text AS BIGINT) END AS event_count,
        CASE WHEN regexp_full_match(created_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
            THEN timezone('UTC', try_strptime(created_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS created_at,
        CASE WHEN regexp_full_match(updated_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
            THEN timezone('UTC', try_strptime(updated_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS updated_at
    FROM keyed
)
SELECT
    row_key,
    CASE WHEN key_ok THEN substr(row_key, 1, 23) END AS bucket,
    CASE WHEN key_ok THEN substr(row_key, 25) END AS type,
    event_count,
    created_at,
    updated_at,
    CASE
        WHEN NOT key_ok THEN 'bad_key'
        WHEN count_text IS NULL THEN 'no_count'
        WHEN event_count IS NULL THEN 'bad_count'
        WHEN created_at IS NULL THEN 'bad_created_at'
        WHEN updated_at IS NULL THEN 'bad_updated_at'
    END AS reason
FROM typed
