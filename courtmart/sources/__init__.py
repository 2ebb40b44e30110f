"""Readers for landing tables, raw files, schedule feeds and the team file."""
