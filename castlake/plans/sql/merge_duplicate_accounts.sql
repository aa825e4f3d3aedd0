WITH RECURSIVE held AS (
    SELECT user_id, 'email' AS kind, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value FROM users
    UNION ALL SELECT user_id, 'login', login FROM users),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b
    FROM held a JOIN held b USING (kind, value) WHERE a.user_id <> b.user_id AND trim(value) <> ''),
reach AS (
    SELECT a AS user_id, a AS other FROM links
    UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other),
grouped AS (SELECT user_id, MIN(other) AS account_id FROM reach GROUP BY user_id),
several AS (SELECT account_id FROM grouped JOIN channels USING (user_id) GROUP BY account_id HAVING COUNT(*) > 1)
SELECT user_id, account_id,
    (SELECT COUNT(DISTINCT channel_id) FROM channels c WHERE c.user_id = g.user_id) AS channel_count,
    (SELECT COUNT(DISTINCT message_id) FROM messages m WHERE m.user_id = g.user_id) AS message_count,
    (SELECT COUNT(DISTINCT subscription_id) FROM subscriptions s WHERE s.user_id = g.user_id) AS subscription_count
FROM grouped g WHERE user_id <> account_id AND account_id NOT IN (SELECT account_id FROM several)
