"""String helpers for handling missing values and parsing numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "No Data"
DECIMAL_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def is_present(text: Column) -> Column:
    """Return false for missing values (null or the string `NaN`). An empty string counts as present."""
    return text.isNotNull() & (text != "NaN")


def or_placeholder(text: Column, placeholder: str = NO_DATA) -> Column:
    return F.when(text != "NaN", text).otherwise(placeholder)


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null rather than an empty string if there is no match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def map_literal(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `text` in a small constant mapping; null if the key is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), text
    )


def whole_number(text: Column) -> Column:
    """Parse a string as an int; null on overflow or for non-integer input such as `3.0`."""
    return text.try_cast("int")


def decimal_number(text: Column) -> Column:
    """Parse a string as a double, e.g. `.500` as 0.5. Special literals that a cast accepts, such as `NaN`, give null."""
    return F.when(text.rlike(rf"\A{DECIMAL_NUMBER}\z"), text.try_cast("double"))


def remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def strip_to_number(text: Column) -> Column:
    """Parse a measurement such as `14.4 ft`, keeping only digits, dots and minus signs; null if that is not a number."""
    # Fast path: nearly all measurements are in feet, and stripping that suffix is much cheaper than a regex replace.
    without_unit = F.when(
        text.rlike(r"\A[0-9.-]* ft\z"), F.substring_index(text, " ", 1)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return (
        without_unit.otherwise(F.regexp_replace(text, "[^0-9.-]+", "")).try_cast(
            "double"
        )
        + 0.0
    )
