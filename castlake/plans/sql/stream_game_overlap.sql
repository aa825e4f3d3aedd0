WITH p AS (
  SELECT DISTINCT stream_id, game_id, started_at, ended_at, COALESCE(ended_at, 'infinity'::TIMESTAMP) AS until
  FROM stream_games WHERE ended_at IS NULL OR ended_at > started_at)
SELECT a.stream_id, a.game_id AS first_game_id, a.started_at AS first_started_at, a.ended_at AS first_ended_at,
       b.game_id AS second_game_id, b.started_at AS second_started_at, b.ended_at AS second_ended_at,
       LEAST(a.ended_at, b.ended_at) AS overlap_ended_at
FROM p a JOIN p b ON a.stream_id = b.stream_id AND b.started_at < a.until
 AND (a.started_at < b.started_at OR (a.started_at = b.started_at AND (a.until < b.until OR (a.until = b.until AND a.game_id < b.game_id))))
