-- Written as join-then-distinct on purpose: the query itself counts per
-- channel first, and this form checks that both give the same answer.
SELECT c.channel_name,
       COUNT(DISTINCT s.subscription_id)::BIGINT AS subscriber_count,
       COUNT(DISTINCT st.stream_id)::BIGINT AS stream_count
FROM channels c
LEFT JOIN subscriptions s ON c.channel_id = s.channel_id
LEFT JOIN streams st ON c.channel_id = st.channel_id
GROUP BY c.channel_name
ORDER BY subscriber_count DESC, c.channel_name
