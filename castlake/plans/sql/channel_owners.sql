SELECT c.channel_name, u.username AS owner
FROM channels c JOIN users u ON c.user_id = u.user_id
