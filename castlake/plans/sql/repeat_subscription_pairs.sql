SELECT user_id, channel_id, COUNT(DISTINCT subscription_id)::BIGINT AS n_subscriptions,
       MIN(subscription_date) AS first_date, MAX(subscription_date) AS last_date
FROM subscriptions
GROUP BY user_id, channel_id
HAVING COUNT(DISTINCT subscription_id) >= 2
