"""Parse and clean player fields from rosters and injury reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart.functions.text import extract_or_null, is_present

UNKNOWN = -1
_INJURY = r"(?s)\A([^(]*)\(([^)]*)\)"


def clean_weight(text: Column) -> Column:
    """Parse a weight such as `215 lb` into pounds: -1 if missing, null if unparseable or not below 1000."""
    pounds = F.regexp_replace(text, "[^0-9.]+", "")
    return (
        F.when(is_present(text), pounds)
        .otherwise(str(UNKNOWN))
        .try_cast("decimal(5,2)")
    )


def clean_nationality(text: Column) -> Column:
    """Return the two-letter country code, or `ND` if it is missing."""
    return F.when(is_present(text), text.substr(1, 2)).otherwise("ND")


def clean_experience(text: Column) -> Column:
    """Parse years in the league: 0 for `R` (rookie), -1 for any other value that is not plain digits."""
    years = F.when(text == "R", 0).when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    return F.coalesce(years, F.lit(UNKNOWN))


def injury_fields(description: Column) -> dict[str, Column]:
    """Split `Day-To-Day (Knee) - Back soon` into `status`, `injury` and `note`; all null without parentheses."""
    return {
        "status": F.trim(extract_or_null(description, _INJURY, 1)),
        "injury": F.trim(extract_or_null(description, _INJURY, 2)),
        "note": F.trim(extract_or_null(description, _INJURY + "[^-]*-(.*)", 3)),
    }
