SELECT chat_id, message_id, timestamp, latest_before,
       epoch_us(latest_before) - epoch_us(timestamp) AS delay_us
FROM (SELECT chat_id, message_id, timestamp, MAX(timestamp) OVER
        (PARTITION BY chat_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM (SELECT DISTINCT chat_id, message_id, timestamp FROM messages WHERE timestamp < TIMESTAMP '2026-01-01'))
WHERE timestamp < latest_before
