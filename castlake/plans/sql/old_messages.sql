SELECT DISTINCT *
FROM messages
WHERE "timestamp" < CAST(DATE '2025-12-31' - INTERVAL 6 MONTH AS TIMESTAMP)
