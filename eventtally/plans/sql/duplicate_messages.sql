-- Messages with two or more effective deliveries.
WITH effective AS (
    SELECT m.*
    FROM event_messages m
    JOIN (SELECT batch_id, min(attempt) AS first_attempt FROM event_messages GROUP BY batch_id) f
        ON m.batch_id = f.batch_id AND m.attempt = f.first_attempt
)
SELECT message_id, count(*) AS deliveries, count(DISTINCT batch_id) AS n_batches, min(publish_ts) AS publish_ts
FROM effective
GROUP BY message_id
HAVING count(*) >= 2
