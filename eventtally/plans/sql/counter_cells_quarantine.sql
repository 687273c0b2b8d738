-- Stored keys that cannot be imported, with the first reason.
SELECT row_key, reason
FROM stored_counters
WHERE reason IS NOT NULL
