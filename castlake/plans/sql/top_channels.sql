SELECT channel_name, subscriber_count FROM (
    SELECT c.channel_id, c.channel_name, COUNT(DISTINCT s.subscription_id)::BIGINT AS subscriber_count
    FROM channels c LEFT JOIN subscriptions s ON c.channel_id = s.channel_id
    GROUP BY c.channel_id, c.channel_name
    ORDER BY subscriber_count DESC, c.channel_id
    LIMIT 10
)
ORDER BY subscriber_count DESC
