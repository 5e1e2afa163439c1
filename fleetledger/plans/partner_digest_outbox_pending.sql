-- Outbox messages of every day without a delivered attempt in the log.
SELECT * FROM ({outbox}) AS o
WHERE message_id NOT IN (SELECT message_id FROM delivery_log WHERE status = 'delivered')
