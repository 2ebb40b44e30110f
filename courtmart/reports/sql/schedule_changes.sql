-- The games that differ between each usable feed and its site's previous one.
-- uses: feed_games
WITH pairs AS (
    SELECT site, feed_id, lag(feed_id) OVER (PARTITION BY site ORDER BY fetched_at, feed_id) AS previous_id
    FROM (SELECT DISTINCT site, feed_id, fetched_at FROM feed_games)
    QUALIFY previous_id IS NOT NULL
), games AS (
    SELECT DISTINCT ON (feed_id, game_date, home_team, away_team)
           feed_id AS listed_in, game_date, home_team, away_team, [arena, city, arena_state, game_type] AS details
    FROM feed_games
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    ORDER BY listing_no
)
SELECT feed_id, game_date, home_team, away_team, site,
       CASE WHEN was.details IS NULL THEN 'added' WHEN now.details IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       was.details[1] AS old_arena, now.details[1] AS new_arena,
       was.details[4] AS old_game_type, now.details[4] AS new_game_type
FROM (FROM pairs JOIN games ON listed_in = previous_id) was
FULL JOIN (FROM pairs JOIN games ON listed_in = feed_id) now USING (site, feed_id, game_date, home_team, away_team)
WHERE was.details IS DISTINCT FROM now.details
