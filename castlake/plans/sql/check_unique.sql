SELECT 'users' AS table_name, 'unique.email' AS rule, email AS row_key, COUNT(*)::BIGINT AS n_rows
FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'users', 'unique.login', login, COUNT(*)
FROM users WHERE login IS NOT NULL GROUP BY login HAVING COUNT(*) > 1
UNION ALL SELECT 'channels', 'unique.channel_name', channel_name, COUNT(*)
FROM channels WHERE channel_name IS NOT NULL GROUP BY channel_name HAVING COUNT(*) > 1
UNION ALL SELECT 'channels', 'unique.user_id', CAST(user_id AS VARCHAR), COUNT(*)
FROM channels WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
