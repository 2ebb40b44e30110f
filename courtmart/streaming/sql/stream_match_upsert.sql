-- Each game as the latest feed without a repeated game has it.
-- uses: feed_games
WITH games AS (
    SELECT feed_id, fetched_at, game_date,
           coalesce(nullif(COLUMNS('_team$|^arena|^city$|^game_type$'), 'NaN'), 'No Data')
    FROM feed_games
)
SELECT DISTINCT ON (game_date, home_team, away_team)
       game_date, home_team, away_team, arena, city, arena_state, game_type, feed_id AS last_feed_id
FROM games
WHERE feed_id NOT IN (SELECT feed_id FROM games GROUP BY feed_id, game_date, home_team, away_team HAVING count(*) > 1)
ORDER BY fetched_at DESC, feed_id DESC
