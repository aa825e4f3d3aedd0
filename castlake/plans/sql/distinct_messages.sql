SELECT DISTINCT * FROM messages
