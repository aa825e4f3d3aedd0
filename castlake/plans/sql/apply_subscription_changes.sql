WITH latest AS (
    SELECT DISTINCT ON (subscription_id) subscription_id, subscription_status AS status
    FROM subscription_changes
    WHERE changed_at IS NOT NULL AND (subscription_status IS NULL OR subscription_status IN ('Active', 'Inactive'))
    ORDER BY subscription_id, changed_at DESC, change_id DESC)
SELECT DISTINCT s.subscription_id, s.user_id, s.channel_id, s.subscription_date,
    CASE WHEN l.subscription_id IS NULL THEN s.subscription_status ELSE l.status END AS subscription_status,
    s.subscription_level
FROM subscriptions s LEFT JOIN latest l ON l.subscription_id = s.subscription_id
