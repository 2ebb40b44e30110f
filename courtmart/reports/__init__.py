"""Reports on shots, games, schedules, rosters and injuries."""
