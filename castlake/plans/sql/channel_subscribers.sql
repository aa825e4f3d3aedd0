SELECT username
FROM users
WHERE user_id IN (
    SELECT user_id FROM subscriptions
    WHERE channel_id = (SELECT channel_id FROM channels WHERE channel_name = 'Lantern & Velvet Live')
)
