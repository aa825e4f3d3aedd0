SELECT 'channels' AS table_name, 'foreign_key.user_id' AS rule, CAST(c.channel_id AS VARCHAR) AS row_key, COUNT(*)::BIGINT AS n_rows
FROM channels c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY c.channel_id
UNION ALL SELECT 'chats', 'foreign_key.channel_id', CAST(chat_id AS VARCHAR), COUNT(*)
FROM chats WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY chat_id
UNION ALL SELECT 'streams', 'foreign_key.channel_id', CAST(stream_id AS VARCHAR), COUNT(*)
FROM streams WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY stream_id
UNION ALL SELECT 'messages', 'foreign_key.chat_id', CAST(message_id AS VARCHAR), COUNT(*)
FROM messages WHERE chat_id IS NOT NULL AND chat_id NOT IN (SELECT chat_id FROM chats WHERE chat_id IS NOT NULL)
GROUP BY message_id
UNION ALL SELECT 'messages', 'foreign_key.user_id', CAST(message_id AS VARCHAR), COUNT(*)
FROM messages WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY message_id
UNION ALL SELECT 'subscriptions', 'foreign_key.user_id', CAST(subscription_id AS VARCHAR), COUNT(*)
FROM subscriptions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY subscription_id
UNION ALL SELECT 'subscriptions', 'foreign_key.channel_id', CAST(subscription_id AS VARCHAR), COUNT(*)
FROM subscriptions WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY subscription_id
UNION ALL SELECT 'stream_games', 'foreign_key.stream_id', CAST(stream_id AS VARCHAR) || ':' || CAST(game_id AS VARCHAR), COUNT(*)
FROM stream_games WHERE stream_id IS NOT NULL AND stream_id NOT IN (SELECT stream_id FROM streams WHERE stream_id IS NOT NULL)
GROUP BY stream_id, game_id
UNION ALL SELECT 'stream_games', 'foreign_key.game_id', CAST(stream_id AS VARCHAR) || ':' || CAST(game_id AS VARCHAR), COUNT(*)
FROM stream_games WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
GROUP BY stream_id, game_id
