-- The stored counters: one row per valid key.
SELECT row_key, bucket, type, event_count, created_at, updated_at
FROM stored_counters
WHERE reason IS NULL
