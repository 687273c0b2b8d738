-- Each stored counter's count and update text at every kept version.
WITH v AS (
    SELECT
        row_key,
        version_ts,
        max(decode(value)) FILTER (WHERE qualifier = 'Count') AS count_text,
        max(decode(value)) FILTER (WHERE qualifier = 'UpdatedAt') AS updated_at_text,
        count(*) FILTER (WHERE qualifier = 'Count') AS n_count
    FROM counter_cells
    WHERE family = 'cf1'
    GROUP BY row_key, version_ts
)
SELECT
    row_key,
    version_ts,
    count_text,
    CASE WHEN regexp_full_match(count_text, '[0-9]{1,18}') THEN CAST(count_text AS BIGINT) END AS event_count,
    updated_at_text
FROM v
WHERE n_count > 0
