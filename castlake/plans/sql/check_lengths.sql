WITH v AS (
    SELECT 'users' AS t, 'username' AS c, CAST(user_id AS VARCHAR) AS k, username AS v, 255 AS lim FROM users
    UNION ALL SELECT 'users', 'email', CAST(user_id AS VARCHAR), email, 255 FROM users
    UNION ALL SELECT 'users', 'login', CAST(user_id AS VARCHAR), login, 255 FROM users
    UNION ALL SELECT 'users', 'password', CAST(user_id AS VARCHAR), password, 255 FROM users
    UNION ALL SELECT 'channels', 'channel_name', CAST(channel_id AS VARCHAR), channel_name, 255 FROM channels
    UNION ALL SELECT 'games', 'game_name', CAST(game_id AS VARCHAR), game_name, 255 FROM games
    UNION ALL SELECT 'games', 'genre', CAST(game_id AS VARCHAR), genre, 100 FROM games
    UNION ALL SELECT 'streams', 'stream_title', CAST(stream_id AS VARCHAR), stream_title, 255 FROM streams
    UNION ALL SELECT 'streams', 'status', CAST(stream_id AS VARCHAR), status, 20 FROM streams
    UNION ALL SELECT 'subscriptions', 'subscription_status', CAST(subscription_id AS VARCHAR), subscription_status, 20 FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'subscription_level', CAST(subscription_id AS VARCHAR), subscription_level, 50 FROM subscriptions
)
SELECT t AS table_name, 'length.' || c AS rule, k AS row_key, COUNT(*)::BIGINT AS n_rows
FROM v WHERE v IS NOT NULL AND LENGTH(RTRIM(v, ' ')) > lim
GROUP BY t, c, k
