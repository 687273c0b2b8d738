-- Each lookup answered with the stored counter of exactly its bucket and type.
SELECT
    r.request_id,
    r.bucket,
    r.type,
    c.row_key IS NOT NULL AS found,
    c.event_count,
    c.created_at,
    c.updated_at
FROM counter_requests r
LEFT JOIN (SELECT * FROM stored_counters WHERE reason IS NULL) c
    ON r.bucket = c.bucket AND r.type = c.type
