WITH links AS (SELECT DISTINCT stream_id, game_id FROM stream_games),
per_game AS (SELECT game_id, COUNT(*) AS n FROM links GROUP BY game_id)
SELECT g.genre,
       COUNT(*)::BIGINT AS games_listed,
       COUNT(*) FILTER (WHERE p.n > 0)::BIGINT AS games_played,
       COALESCE(SUM(p.n), 0)::BIGINT AS link_count,
       (SELECT COUNT(DISTINCT l.stream_id) FROM links l JOIN games g2 ON l.game_id = g2.game_id
        WHERE g2.genre IS NOT DISTINCT FROM g.genre)::BIGINT AS distinct_streams
FROM games g LEFT JOIN per_game p ON g.game_id = p.game_id
GROUP BY g.genre
