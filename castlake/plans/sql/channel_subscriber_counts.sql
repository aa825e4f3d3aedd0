SELECT c.channel_name, COUNT(DISTINCT s.subscription_id)::BIGINT AS subscriber_count
FROM subscriptions s JOIN channels c ON s.channel_id = c.channel_id
GROUP BY c.channel_name
