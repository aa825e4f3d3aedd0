SELECT m.message_text, m."timestamp", u.username
FROM (SELECT DISTINCT * FROM messages) m
JOIN users u ON m.user_id = u.user_id
WHERE m.chat_id = 1
ORDER BY m."timestamp" ASC NULLS LAST, m.message_id
