-- Each batch clock as UTC audit text, milliseconds truncated.
SELECT batch_id, attempt, flush_ts, strftime(timezone('UTC', flush_ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS stamp
FROM flushes
