WITH per_hour AS (
    SELECT c.channel_id, hour(m."timestamp") AS hour, COUNT(DISTINCT m.message_id) AS n
    FROM messages m JOIN chats c ON m.chat_id = c.chat_id
    WHERE m."timestamp" IS NOT NULL
    GROUP BY c.channel_id, hour(m."timestamp")),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id ORDER BY n DESC, hour) AS rn FROM per_hour)
SELECT channel_id, hour::INTEGER AS peak_hour, n::BIGINT AS peak_hour_messages FROM ranked WHERE rn = 1
