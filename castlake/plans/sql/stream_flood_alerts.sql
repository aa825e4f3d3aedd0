WITH sent AS (SELECT DISTINCT message_id, user_id, "timestamp" FROM messages WHERE "timestamp" IS NOT NULL)
SELECT * FROM (
    SELECT message_id, user_id, "timestamp", COUNT(*) OVER (
        PARTITION BY user_id ORDER BY "timestamp"
        RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW) AS recent_count
    FROM sent)
WHERE recent_count >= 5
