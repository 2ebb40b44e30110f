"""Batch jobs that extract tables from landed statistics pages for all teams, players and seasons."""
