"""Parse shot chart markers and assign shots to court zones and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart.functions.text import DECIMAL_NUMBER, map_literal

# Court zones, ordered by id.
ZONES = (
    "Left Corner 3",
    "Right Corner 3",
    "Center 3",
    "Left Middy",
    "Center Middy",
    "Right Middy",
    "In the Paint",
    "Backcourt",
)
# Half-court dimensions in chart pixels and in feet.
_WIDTH_PIXELS, _WIDTH_FEET = 500, 50
_LENGTH_PIXELS, _LENGTH_FEET = 472, 47
_CELL_FEET = 2

_OFFSET = rf"[^:;]*:\s*({DECIMAL_NUMBER})\s*px"
_STYLE = rf"{_OFFSET}[^;]*;{_OFFSET}"
# Regex for a marker's tooltip. Overtime tooltips use a different format and are not parsed.
_TOOLTIP = r"([0-9])[a-z]{2} quarter, (\S*) remaining<br>(.*) (made|missed) ([0-9])-pointer from ([0-9]*) ft"


def _extract_groups(text: Column, pattern: str, *groups: int) -> Column:
    """Return an array of capture groups matched at the start of `text`, or null.

    Only the last of `groups` may contain spaces. Extracting groups individually would rerun the regex for each one.
    """
    joined = F.regexp_replace(
        text, rf"(?s)\A(?:{pattern})?.*", " ".join(f"${group}" for group in groups)
    )
    return F.split(F.nullif(joined, F.lit(" " * (len(groups) - 1))), " ", len(groups))


def parse_style_offsets(style: Column) -> Column:
    """Extract pixel offsets from the first two CSS declarations, treated as top and left regardless of their names."""
    return _extract_groups(style, _STYLE, 1, 2)


def marker_position(offsets: Column) -> dict[str, Column]:
    """Convert the output of `parse_style_offsets` to `x` and `y` in feet, as strings such as `14.4 ft`."""
    top, left = (F.get(offsets, index).try_cast("double") for index in range(2))
    return {
        "x": _format_feet(left / _WIDTH_PIXELS * _WIDTH_FEET),
        "y": _format_feet(top / _LENGTH_PIXELS * _LENGTH_FEET),
    }


def _format_feet(value: Column) -> Column:
    """Format a double as feet, truncating the number to four characters.

    The result depends on the order of floating-point operations: 145 px gives 14.4, not 14.5.
    """
    text = value.cast("string")
    without_exponent = F.when(
        text.contains("E"), value.try_cast("decimal(38,6)").cast("string")
    ).otherwise(text)
    return F.concat(without_exponent.substr(1, 4), F.lit(" ft"))


def parse_tooltip(tooltip: Column) -> Column:
    """Extract the six fields of a marker's tooltip; null if it does not match the expected format."""
    return _extract_groups(tooltip, _TOOLTIP, 1, 2, 4, 5, 6, 3)


def shot_attributes(tooltip_fields: Column) -> dict[str, Column]:
    """Build shot attribute columns from the output of `parse_tooltip`."""
    quarter, clock, outcome, value, feet, player = (
        F.get(tooltip_fields, index) for index in range(6)
    )
    return {
        "quarter_no": quarter.try_cast("int"),
        "time_remaining": clock,
        "player": player,
        "make_miss": map_literal(outcome, {"made": "MAKE", "missed": "MISS"}),
        "shot_value": value.try_cast("int"),
        "distance": F.concat(feet, F.lit(" ft")),
    }


def shot_made(make_miss: Column) -> Column:
    """Return true for `MAKE`, false for `MISS`, and null otherwise."""
    return F.when(make_miss == "MAKE", True).when(make_miss == "MISS", False)


def court_zone(x: Column, y: Column, distance: Column) -> Column:
    """Return the zone of a shot `x` feet across the court and `y` feet from the baseline. Never null.

    The first matching rule applies, so a backcourt shot with a known long distance is a `Center 3`, not `Backcourt`.
    """
    is_corner_three = (y < 14) & (distance >= 22)
    return (
        F.when(is_corner_three & (x < 25), "Left Corner 3")
        .when(is_corner_three, "Right Corner 3")
        .when((y >= 14) & (distance >= 23.75), "Center 3")
        .when(x.between(15, 33) & (y < 19), "In the Paint")
        .when(y > 47, "Backcourt")
        .when(x < 15, "Left Middy")
        .when(x > 33, "Right Middy")
        .otherwise("Center Middy")
    )


def court_cell(feet: Column) -> Column:
    """Bin a coordinate into a two-foot grid cell; -0.6 falls in cell -1."""
    return F.floor(feet / _CELL_FEET)
