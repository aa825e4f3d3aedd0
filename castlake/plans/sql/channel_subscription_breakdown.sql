SELECT channel_id,
  COUNT(*) FILTER (WHERE subscription_status = 'Active' AND subscription_level = 'Follower')::BIGINT AS active_followers,
  COUNT(*) FILTER (WHERE subscription_status = 'Active' AND subscription_level = 'Subscriber')::BIGINT AS active_subscribers,
  COUNT(*) FILTER (WHERE subscription_status = 'Inactive' AND subscription_level = 'Follower')::BIGINT AS inactive_followers,
  COUNT(*) FILTER (WHERE subscription_status = 'Inactive' AND subscription_level = 'Subscriber')::BIGINT AS inactive_subscribers,
  COUNT(*) FILTER (WHERE NOT (COALESCE(subscription_status IN ('Active', 'Inactive')
                                       AND subscription_level IN ('Follower', 'Subscriber'), FALSE)))::BIGINT AS other_values
FROM (SELECT DISTINCT * FROM subscriptions)
GROUP BY channel_id
