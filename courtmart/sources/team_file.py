"""Parse the team file: four semicolon-delimited fields per record, with CSV quoting and no header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ("column1", "column2", "column3", "column4")

# Use a regex to reject malformed lines; Spark's CSV reader would repair unclosed quotes and pad short records.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^";][^;]*+|)'
_RECORD_PATTERN = r"\A" + ";".join([_FIELD_PATTERN] * len(COLUMNS)) + r"\z"


def _is_record() -> Column:
    return F.col("line_text").rlike(_RECORD_PATTERN)


def _extract_field(position: int) -> Column:
    field = F.regexp_extract("line_text", _RECORD_PATTERN, position)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_team_records(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into `line_no` and four untrimmed fields. Empty unquoted fields become null."""
    fields = (
        _extract_field(position).alias(name)
        for position, name in enumerate(COLUMNS, start=1)
    )
    return lines.filter(_is_record()).select("line_no", *fields)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with a rejection `reason`."""
    reason = F.when(F.col("line_text") != "", "not_four_fields").otherwise("empty")
    return lines.filter(~_is_record().eqNullSafe(True)).withColumn("reason", reason)
