SELECT ch.channel_name, COUNT(DISTINCT m.message_id)::BIGINT AS message_count
FROM messages m
JOIN chats c ON m.chat_id = c.chat_id
JOIN channels ch ON c.channel_id = ch.channel_id
GROUP BY ch.channel_name
