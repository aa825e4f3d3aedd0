SELECT username, COUNT(*)::BIGINT AS n_users FROM users GROUP BY username HAVING COUNT(*) >= 2
