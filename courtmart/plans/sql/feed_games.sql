-- The kept games of every feed, in the order of the document.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(feed_json) THEN json_extract(feed_json, '$.leagueSchedule.gameDates[*].games[*]')
           END AS games
    FROM schedule_feeds
), listed AS (
    SELECT site, feed_id, fetched_at, unnest(games) AS game, generate_subscripts(games, 1) AS listing_no
    FROM documents
), nicknames AS (
    SELECT team_name, team_code FROM team_names WHERE name_kind = 'nickname'
)
SELECT site, feed_id, fetched_at, listing_no,
       CAST(try_strptime(game ->> 'gameDateEst', '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS game_date,
       (SELECT team_code FROM nicknames WHERE team_name = (game ->> '$.homeTeam.teamName')) AS home_team,
       (SELECT team_code FROM nicknames WHERE team_name = (game ->> '$.awayTeam.teamName')) AS away_team,
       if(json_exists(game, '$.arenaName'), game ->> 'arenaName', '') AS arena,
       if(json_exists(game, '$.arenaCity'), game ->> 'arenaCity', '') AS city,
       if(json_exists(game, '$.arenaState'), game ->> 'arenaState', '') AS arena_state,
       CASE WHEN NOT json_exists(game, '$.gameLabel') OR (game ->> 'gameLabel') = '' THEN 'Regular Season'
            ELSE game ->> 'gameLabel' END AS game_type
FROM listed
WHERE length(game ->> 'gameDateEst') = 20
  AND try_strptime(game ->> 'gameDateEst', '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND coalesce(game ->> 'gameLabel', '') NOT IN (
      'Preseason', 'Rising Stars Semifinal', 'Rising Stars Championship', 'All-Star Semifinal', 'All-Star Championship'
  )
