SELECT u.user_id, u.username, COUNT(DISTINCT s.subscription_id)::BIGINT AS subscription_count
FROM users u JOIN subscriptions s ON u.user_id = s.user_id
GROUP BY u.user_id, u.username
HAVING COUNT(DISTINCT s.subscription_id) > 1
