SELECT 'users' AS table_name, COUNT(*)::BIGINT AS n_rows FROM users
UNION ALL SELECT 'channels', COUNT(*) FROM channels
UNION ALL SELECT 'chats', COUNT(*) FROM chats
UNION ALL SELECT 'games', COUNT(*) FROM games
UNION ALL SELECT 'streams', COUNT(*) FROM streams
UNION ALL SELECT 'messages', COUNT(*) FROM messages
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions
UNION ALL SELECT 'stream_games', COUNT(*) FROM stream_games
