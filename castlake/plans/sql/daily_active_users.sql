WITH acts AS (
    SELECT DISTINCT user_id, day FROM (
        SELECT user_id, "timestamp"::DATE AS day FROM messages UNION ALL SELECT user_id, subscription_date::DATE FROM subscriptions)
    WHERE day <= DATE '2025-12-31'),
days AS (
    SELECT UNNEST(generate_series((SELECT MIN(day) FROM acts), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, COUNT(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS active_users,
       COUNT(DISTINCT a.user_id) FILTER (WHERE a.day > d.day - 7) AS active_users_7d,
       COUNT(DISTINCT a.user_id) AS active_users_30d
FROM days d LEFT JOIN acts a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
