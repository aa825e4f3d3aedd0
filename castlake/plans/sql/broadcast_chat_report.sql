SELECT s.stream_id, s.channel_id, COUNT(DISTINCT m.message_id) AS message_count, COUNT(DISTINCT m.user_id) AS chatter_count
FROM streams s
LEFT JOIN (SELECT m.*, c.channel_id FROM messages m JOIN chats c USING (chat_id)) m
    ON m.channel_id = s.channel_id AND m."timestamp" >= s.start_datetime
    AND (s.end_datetime IS NULL OR m."timestamp" < s.end_datetime)
GROUP BY s.stream_id, s.channel_id
