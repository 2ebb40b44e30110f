"""Storage layer: Parquet tables with atomic commits, merge operations and relational database access."""
