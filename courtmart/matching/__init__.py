"""Entity resolution: match names to codes, rosters, catalog entries and pages."""
