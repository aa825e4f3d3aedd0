WITH gaps AS (
    SELECT *, COALESCE("timestamp" - LAG("timestamp") OVER w >= INTERVAL 30 MINUTE, TRUE)::INT AS opens
    FROM messages WHERE "timestamp" IS NOT NULL WINDOW w AS (PARTITION BY chat_id ORDER BY "timestamp")),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY chat_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT chat_id, MIN("timestamp") AS started_at, MAX("timestamp") AS ended_at,
       COUNT(DISTINCT message_id) AS message_count, COUNT(DISTINCT user_id) AS chatter_count
FROM numbered GROUP BY chat_id, session
