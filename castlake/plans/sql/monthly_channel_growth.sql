WITH monthly AS (
    SELECT channel_id, CAST(date_trunc('month', subscription_date) AS DATE) AS month,
           COUNT(DISTINCT subscription_id)::BIGINT AS new_subscriptions
    FROM subscriptions WHERE subscription_date IS NOT NULL
    GROUP BY channel_id, CAST(date_trunc('month', subscription_date) AS DATE))
SELECT channel_id, month, new_subscriptions,
       SUM(new_subscriptions) OVER (PARTITION BY channel_id ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total_subscriptions
FROM monthly
