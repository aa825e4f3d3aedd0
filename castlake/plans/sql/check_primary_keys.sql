SELECT 'users' AS table_name, 'primary_key' AS rule, CAST(user_id AS VARCHAR) AS row_key, COUNT(*)::BIGINT AS n_rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'channels', 'primary_key', CAST(channel_id AS VARCHAR), COUNT(*)
FROM channels WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING COUNT(*) > 1
UNION ALL SELECT 'chats', 'primary_key', CAST(chat_id AS VARCHAR), COUNT(*)
FROM chats WHERE chat_id IS NOT NULL GROUP BY chat_id HAVING COUNT(*) > 1
UNION ALL SELECT 'games', 'primary_key', CAST(game_id AS VARCHAR), COUNT(*)
FROM games WHERE game_id IS NOT NULL GROUP BY game_id HAVING COUNT(*) > 1
UNION ALL SELECT 'streams', 'primary_key', CAST(stream_id AS VARCHAR), COUNT(*)
FROM streams WHERE stream_id IS NOT NULL GROUP BY stream_id HAVING COUNT(*) > 1
UNION ALL SELECT 'messages', 'primary_key', CAST(message_id AS VARCHAR), COUNT(*)
FROM messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING COUNT(*) > 1
UNION ALL SELECT 'subscriptions', 'primary_key', CAST(subscription_id AS VARCHAR), COUNT(*)
FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stream_games', 'primary_key', CAST(stream_id AS VARCHAR) || ':' || CAST(game_id AS VARCHAR), COUNT(*)
FROM stream_games WHERE stream_id IS NOT NULL AND game_id IS NOT NULL GROUP BY stream_id, game_id HAVING COUNT(*) > 1
