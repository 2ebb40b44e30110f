-- The distinct plays that name their game and both scores.
-- uses: clean_plays
SELECT DISTINCT *, home_score - away_score AS margin
FROM clean_plays
WHERE game_date || home_team || away_team || home_score || away_score IS NOT NULL
