SELECT 'streams' AS table_name, 'domain.status' AS rule, CAST(stream_id AS VARCHAR) AS row_key, COUNT(*)::BIGINT AS n_rows
FROM streams WHERE status IS NOT NULL AND status NOT IN ('Active', 'Completed') GROUP BY stream_id
UNION ALL SELECT 'subscriptions', 'domain.subscription_status', CAST(subscription_id AS VARCHAR), COUNT(*)
FROM subscriptions WHERE subscription_status IS NOT NULL AND subscription_status NOT IN ('Active', 'Inactive')
GROUP BY subscription_id
UNION ALL SELECT 'subscriptions', 'domain.subscription_level', CAST(subscription_id AS VARCHAR), COUNT(*)
FROM subscriptions WHERE subscription_level IS NOT NULL AND subscription_level NOT IN ('Follower', 'Subscriber')
GROUP BY subscription_id
