WITH s AS (
  SELECT DISTINCT subscription_id, channel_id, subscription_date, subscription_date + INTERVAL 3 MONTH AS checked_at
  FROM subscriptions WHERE subscription_date + INTERVAL 3 MONTH <= TIMESTAMP '2025-12-31'),
latest AS (
  SELECT s.subscription_id, c.subscription_status AS status
  FROM s JOIN subscription_changes c ON c.subscription_id = s.subscription_id AND c.changed_at <= s.checked_at
  QUALIFY ROW_NUMBER() OVER (PARTITION BY s.subscription_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1)
SELECT channel_id, date_trunc('month', subscription_date)::DATE AS month, COUNT(*) AS subscriber_count,
       COUNT(*) FILTER (WHERE status = 'Active') AS retained_count
FROM s LEFT JOIN latest USING (subscription_id) GROUP BY ALL
