-- Stored counters of the buckets from 2026-05-02 (inclusive) to 2026-05-03, in key order.
SELECT row_key, bucket, type, event_count, created_at, updated_at
FROM stored_counters
WHERE reason IS NULL AND bucket >= '2026-05-02T00:00:00.000' AND bucket < '2026-05-03T00:00:00.000'
ORDER BY row_key
