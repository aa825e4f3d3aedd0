WITH lists AS (
WITH follows AS (SELECT DISTINCT channel_id, user_id FROM subscriptions),
sizes AS (SELECT channel_id, COUNT(*) AS n FROM follows GROUP BY channel_id),
pairs AS (
    SELECT a.channel_id AS a, b.channel_id AS b, COUNT(*) AS shared
    FROM follows a JOIN follows b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id GROUP BY ALL),
scored AS (
    SELECT a, b, shared, shared / (x.n + y.n - shared)::DOUBLE AS similarity
    FROM pairs JOIN sizes x ON x.channel_id = a JOIN sizes y ON y.channel_id = b)
SELECT a AS channel_id, (ROW_NUMBER() OVER (PARTITION BY a ORDER BY similarity DESC, b))::INT AS rank,
       b AS similar_channel_id, shared AS shared_users, similarity
FROM scored QUALIFY rank <= 10
),
followed AS (SELECT DISTINCT user_id, channel_id FROM subscriptions),
proposals AS (
    SELECT f.user_id, l.similar_channel_id AS channel_id, COUNT(*) AS proposed_by, MIN(l.rank) AS best_rank
    FROM followed f JOIN lists l USING (channel_id) GROUP BY ALL)
SELECT user_id, (ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY proposed_by DESC, best_rank, channel_id))::INT AS rank,
       channel_id, proposed_by, best_rank
FROM proposals ANTI JOIN followed USING (user_id, channel_id) QUALIFY rank <= 10
