WITH RECURSIVE held AS (
    SELECT user_id, 'email' AS kind, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value FROM users
    UNION ALL SELECT user_id, 'login', login FROM users),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b
    FROM held a JOIN held b USING (kind, value) WHERE a.user_id <> b.user_id AND trim(value) <> ''),
reach AS (
    SELECT a AS user_id, a AS other FROM links
    UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT user_id, MIN(other) AS account_id, COUNT(*) AS group_size FROM reach GROUP BY user_id
