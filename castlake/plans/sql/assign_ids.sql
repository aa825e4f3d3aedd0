SELECT ROW_NUMBER() OVER (ORDER BY "timestamp" ASC NULLS LAST, message_id)::BIGINT AS new_id, *
FROM messages
