WITH v AS (
    SELECT 'users' AS t, 'not_null.' || c AS rule, CAST(user_id AS VARCHAR) AS k FROM (
        SELECT user_id, unnest([
            CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN username IS NULL THEN 'username' END,
            CASE WHEN email IS NULL THEN 'email' END, CASE WHEN login IS NULL THEN 'login' END,
            CASE WHEN password IS NULL THEN 'password' END,
            CASE WHEN registration_date IS NULL THEN 'registration_date' END]) AS c FROM users) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'channels', 'not_null.' || c, CAST(channel_id AS VARCHAR) FROM (
        SELECT channel_id, unnest([
            CASE WHEN channel_id IS NULL THEN 'channel_id' END, CASE WHEN channel_name IS NULL THEN 'channel_name' END,
            CASE WHEN user_id IS NULL THEN 'user_id' END]) AS c FROM channels) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'chats', 'not_null.' || c, CAST(chat_id AS VARCHAR) FROM (
        SELECT chat_id, unnest([
            CASE WHEN chat_id IS NULL THEN 'chat_id' END, CASE WHEN channel_id IS NULL THEN 'channel_id' END]) AS c
        FROM chats) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'games', 'not_null.' || c, CAST(game_id AS VARCHAR) FROM (
        SELECT game_id, unnest([
            CASE WHEN game_id IS NULL THEN 'game_id' END, CASE WHEN game_name IS NULL THEN 'game_name' END]) AS c
        FROM games) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'streams', 'not_null.' || c, CAST(stream_id AS VARCHAR) FROM (
        SELECT stream_id, unnest([
            CASE WHEN stream_id IS NULL THEN 'stream_id' END, CASE WHEN channel_id IS NULL THEN 'channel_id' END,
            CASE WHEN stream_title IS NULL THEN 'stream_title' END,
            CASE WHEN start_datetime IS NULL THEN 'start_datetime' END]) AS c FROM streams) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'messages', 'not_null.' || c, CAST(message_id AS VARCHAR) FROM (
        SELECT message_id, unnest([
            CASE WHEN message_id IS NULL THEN 'message_id' END, CASE WHEN chat_id IS NULL THEN 'chat_id' END,
            CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN message_text IS NULL THEN 'message_text' END,
            CASE WHEN "timestamp" IS NULL THEN 'timestamp' END]) AS c FROM messages) WHERE c IS NOT NULL
    UNION ALL
    SELECT 'subscriptions', 'not_null.' || c, CAST(subscription_id AS VARCHAR) FROM (
        SELECT subscription_id, unnest([
            CASE WHEN subscription_id IS NULL THEN 'subscription_id' END,
            CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN channel_id IS NULL THEN 'channel_id' END,
            CASE WHEN subscription_date IS NULL THEN 'subscription_date' END]) AS c FROM subscriptions)
        WHERE c IS NOT NULL
    UNION ALL
    SELECT 'stream_games', 'not_null.' || c, CAST(stream_id AS VARCHAR) || ':' || CAST(game_id AS VARCHAR) FROM (
        SELECT stream_id, game_id, unnest([
            CASE WHEN stream_id IS NULL THEN 'stream_id' END, CASE WHEN game_id IS NULL THEN 'game_id' END,
            CASE WHEN started_at IS NULL THEN 'started_at' END]) AS c FROM stream_games) WHERE c IS NOT NULL
)
SELECT t AS table_name, rule, k AS row_key, COUNT(*)::BIGINT AS n_rows FROM v GROUP BY t, rule, k
