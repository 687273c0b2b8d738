-- The raw messages, every row as it is.
SELECT message_id, batch_id, attempt, publish_ts, value FROM event_messages
