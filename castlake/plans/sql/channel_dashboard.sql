WITH subs AS (
    SELECT channel_id, COUNT(DISTINCT subscription_id) AS subscription_count,
           COUNT(DISTINCT user_id) AS distinct_subscribers
    FROM subscriptions GROUP BY channel_id),
st AS (
    SELECT channel_id, COUNT(*) AS stream_count,
           COUNT(*) FILTER (WHERE status = 'Active') AS active_stream_count,
           SUM(viewers)::BIGINT AS total_viewers
    FROM streams GROUP BY channel_id),
ct AS (SELECT channel_id, COUNT(*) AS chat_count FROM chats GROUP BY channel_id),
mc AS (
    SELECT c.channel_id, COUNT(DISTINCT m.message_id) AS message_count
    FROM messages m JOIN chats c ON m.chat_id = c.chat_id GROUP BY c.channel_id)
SELECT ch.channel_id, ch.channel_name, u.username AS owner,
       COALESCE(subs.subscription_count, 0)::BIGINT AS subscription_count,
       COALESCE(subs.distinct_subscribers, 0)::BIGINT AS distinct_subscribers,
       COALESCE(st.stream_count, 0)::BIGINT AS stream_count,
       COALESCE(st.active_stream_count, 0)::BIGINT AS active_stream_count,
       st.total_viewers,
       COALESCE(ct.chat_count, 0)::BIGINT AS chat_count,
       COALESCE(mc.message_count, 0)::BIGINT AS message_count
FROM channels ch
LEFT JOIN users u ON ch.user_id = u.user_id
LEFT JOIN subs ON ch.channel_id = subs.channel_id
LEFT JOIN st ON ch.channel_id = st.channel_id
LEFT JOIN ct ON ch.channel_id = ct.channel_id
LEFT JOIN mc ON ch.channel_id = mc.channel_id
