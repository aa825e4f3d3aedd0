SELECT c.channel_name, SUM(s.viewers)::BIGINT AS total_viewers
FROM streams s JOIN channels c ON s.channel_id = c.channel_id
WHERE c.channel_name = 'Lantern & Velvet Live'
GROUP BY c.channel_name
