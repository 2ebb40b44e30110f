-- The last play before each shot, and the shooting side's margin then.
-- uses: distinct_shots, usable_plays
SELECT row_id, player, made, play_row_id, margin, quarter_no >= 4 AND clock <= 300 AND abs(margin) <= 5 AS clutch
FROM (
    SELECT s.*, p.row_id AS play_row_id, coalesce(if(player_team = s.home_team, p.margin, -p.margin), 0) AS margin
    FROM (FROM distinct_shots SEMI JOIN usable_plays USING (game_date, home_team, away_team)) s
    LEFT JOIN (FROM usable_plays WHERE clock IS NOT NULL) p
      ON p.game_date = s.game_date AND p.home_team = s.home_team AND p.away_team = s.away_team
     AND 10000 * p.quarter_no - p.clock < 10000 * s.quarter_no - s.clock
    WHERE s.clock IS NOT NULL AND player_team IN (s.home_team, s.away_team)
    QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY p.quarter_no DESC, p.clock, p.row_id DESC) = 1
)
