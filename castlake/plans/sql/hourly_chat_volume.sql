SELECT chat_id, date_trunc('hour', "timestamp") AS hour_start, COUNT(DISTINCT message_id)::BIGINT AS message_count
FROM messages
WHERE "timestamp" IS NOT NULL
GROUP BY chat_id, date_trunc('hour', "timestamp")
