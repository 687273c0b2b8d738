-- Every stored counter in key order.
SELECT row_key, bucket, type, event_count, created_at, updated_at
FROM stored_counters
WHERE reason IS NULL
ORDER BY row_key
