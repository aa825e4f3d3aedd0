SELECT g.game_name, COUNT(*)::BIGINT AS stream_count
FROM (SELECT DISTINCT stream_id, game_id FROM stream_games) sg
JOIN games g ON g.game_id = sg.game_id
GROUP BY g.game_name
ORDER BY stream_count DESC, g.game_name
