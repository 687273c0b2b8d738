-- Every row of each delivery batch's first attempt.
SELECT m.message_id, m.batch_id, m.attempt, m.publish_ts, m.value
FROM event_messages m
JOIN (SELECT batch_id, min(attempt) AS first_attempt FROM event_messages GROUP BY batch_id) f
    ON m.batch_id = f.batch_id AND m.attempt = f.first_attempt
