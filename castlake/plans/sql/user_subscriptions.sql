SELECT u.username, c.channel_name, s.subscription_date
FROM (SELECT DISTINCT * FROM subscriptions) s
JOIN users u ON s.user_id = u.user_id
JOIN channels c ON s.channel_id = c.channel_id
WHERE u.username = 'mirokai'
