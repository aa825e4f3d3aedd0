SELECT chat_id, AVG(LENGTH(message_text))::DOUBLE AS avg_message_length
FROM (SELECT DISTINCT * FROM messages)
GROUP BY chat_id
