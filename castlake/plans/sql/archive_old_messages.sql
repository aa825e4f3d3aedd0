SELECT date_trunc('month', "timestamp")::DATE AS month, COUNT(*) AS n_rows
FROM messages WHERE "timestamp" < TIMESTAMP '2025-06-30' GROUP BY ALL
