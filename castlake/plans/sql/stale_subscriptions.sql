SELECT DISTINCT *
FROM subscriptions
WHERE subscription_date < CAST(DATE '2025-12-31' - INTERVAL 6 MONTH AS TIMESTAMP)
