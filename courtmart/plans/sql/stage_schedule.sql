-- The games of each site's latest usable feed.
-- uses: feed_games
SELECT site, feed_id, game_date, home_team, away_team, arena, city, arena_state, game_type
FROM feed_games
QUALIFY rank() OVER (PARTITION BY site ORDER BY fetched_at DESC, feed_id DESC) = 1
