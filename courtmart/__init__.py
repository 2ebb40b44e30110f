"""Basketball data warehouse on Spark that loads landed feeds and pages into a star schema of shots."""

__version__ = "0.1.0"
