-- Four current cells per stored counter.
WITH c AS (SELECT * FROM stored_counters WHERE reason IS NULL),
texts AS (
    SELECT row_key, updated_at, 'EventType' AS qualifier, type AS text FROM c
    UNION ALL SELECT row_key, updated_at, 'CreatedAt', strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%gZ') FROM c
    UNION ALL SELECT row_key, updated_at, 'UpdatedAt', strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%gZ') FROM c
    UNION ALL SELECT row_key, updated_at, 'Count', CAST(event_count AS VARCHAR) FROM c
)
SELECT row_key, 'cf1' AS family, qualifier, date_trunc('millisecond', updated_at) AS version_ts, encode(text) AS value
FROM texts
