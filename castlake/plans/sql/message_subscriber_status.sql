WITH sent AS (
    SELECT DISTINCT m.message_id, m.user_id, c.channel_id, m."timestamp" AS at FROM messages m LEFT JOIN chats c USING (chat_id)),
held AS (SELECT DISTINCT subscription_id, user_id, channel_id FROM subscriptions),
states AS (
    SELECT s.message_id, l.subscription_status
    FROM sent s JOIN held h USING (user_id, channel_id)
    JOIN subscription_changes l ON l.subscription_id = h.subscription_id AND l.changed_at <= s.at
    QUALIFY ROW_NUMBER() OVER (PARTITION BY s.message_id, h.subscription_id ORDER BY l.changed_at DESC, l.change_id DESC) = 1),
judged AS (
    SELECT message_id, CASE WHEN BOOL_OR(COALESCE(subscription_status = 'Active', FALSE)) THEN 'Active' ELSE 'Inactive' END AS status
    FROM states GROUP BY message_id)
SELECT message_id, user_id, channel_id, status AS subscription_status FROM sent LEFT JOIN judged USING (message_id)
