WITH owned AS (SELECT user_id, COUNT(*) AS n FROM channels GROUP BY user_id),
subs AS (
    SELECT user_id, COUNT(DISTINCT subscription_id) AS subscription_count,
           COUNT(DISTINCT channel_id) AS channels_followed
    FROM subscriptions GROUP BY user_id),
msgs AS (
    SELECT user_id, COUNT(DISTINCT message_id) AS messages_sent,
           MIN("timestamp") AS first_message_at, MAX("timestamp") AS last_message_at
    FROM messages GROUP BY user_id)
SELECT u.user_id, u.username,
       COALESCE(owned.n, 0)::BIGINT AS channels_owned,
       COALESCE(subs.subscription_count, 0)::BIGINT AS subscription_count,
       COALESCE(subs.channels_followed, 0)::BIGINT AS channels_followed,
       COALESCE(msgs.messages_sent, 0)::BIGINT AS messages_sent,
       msgs.first_message_at, msgs.last_message_at
FROM users u
LEFT JOIN owned ON u.user_id = owned.user_id
LEFT JOIN subs ON u.user_id = subs.user_id
LEFT JOIN msgs ON u.user_id = msgs.user_id
