SELECT subscription_id, user_id, channel_id, subscription_date,
       CASE WHEN subscription_date < CAST(DATE '2025-12-31' - INTERVAL 6 MONTH AS TIMESTAMP) THEN 'Inactive'
            ELSE subscription_status END AS subscription_status,
       subscription_level
FROM (SELECT DISTINCT * FROM subscriptions)
