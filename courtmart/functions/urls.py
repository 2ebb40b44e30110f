"""Build, classify and parse URLs using the path templates shared by all league sites."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtmart.functions.dates import date_from_parts
from courtmart.functions.text import extract_or_null

_SITE = r"\Ahttps://([^/]*)"
_MONTH_NAMES = "january|february|march|april|may|june|july|august|september|october|november|december"
# Regex for each placeholder in a path template.
_PART_PATTERNS = {
    "year": "[0-9]{4}",
    "y": "[0-9]{4}",
    "m": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
    "game": "[0-9]{8}0[A-Z0-9]{3}",
    "team": "[A-Z0-9]{3}",
    "initial": "[a-z]",
    "slug": "[a-z]+[0-9]+",
    "month": f"(?:{_MONTH_NAMES})(?:-[0-9]{{4}})?",
}
TEAM_CODE = _PART_PATTERNS["team"]


def extract_site(url: Column) -> Column:
    return extract_or_null(url, _SITE + "/")


def build_url(site: Column, path: Column) -> Column:
    return F.concat(F.lit("https://"), site, path)


@dataclass(frozen=True)
class PageKind:
    """A page kind and its path template. Methods that parse a URL assume it matches the template."""

    name: str
    template: str

    @property
    def _pieces(self) -> list[tuple[str, str | None]]:
        return [
            (literal, part) for literal, part, _, _ in Formatter().parse(self.template)
        ]

    @property
    def parts(self) -> list[str]:
        return [part for _, part in self._pieces if part]

    @property
    def folder(self) -> str:
        """The directory prefix shared by all paths of this kind."""
        return self._pieces[0][0].rpartition("/")[0]

    def path_pattern(self, before: str | None = None) -> str:
        """Build a regex for the full path, or for the prefix up to the placeholder named by `before`."""
        pattern = ""
        for literal, part in self._pieces:
            pattern += re.escape(literal)
            if part is None or part == before:
                break
            pattern += _PART_PATTERNS[part]
        return pattern

    def matches(self, url: Column) -> Column:
        # The `contains` predicate is pushed down to the Parquet reader, which can then skip whole row groups.
        return url.contains(self.folder) & url.rlike(rf"{_SITE}{self.path_pattern()}\z")

    def part(self, url: Column, name: str) -> Column:
        return _extract_part(url, name, [self])

    def year(self, url: Column) -> Column:
        return self.part(url, "year").try_cast("int")

    def date(self, url: Column) -> Column:
        """Extract the page date from the URL; null if it is not a valid calendar date."""
        if "game" in self.parts:
            return _parse_game_date(self.part(url, "game"))
        return date_from_parts(*(self.part(url, name) for name in "ymd"))

    def url(self, site: Column, **parts: Column) -> Column:
        """Build a page URL on `site` by filling the template with `parts`."""
        segments = (
            F.concat(F.lit(literal), F.lit(parts.get(part, "")).cast("string"))
            for literal, part in self._pieces
        )
        return build_url(site, F.concat(*segments))


def _extract_part(url: Column, name: str, kinds: Sequence[PageKind]) -> Column:
    prefix_pattern = "|".join(kind.path_pattern(before=name) for kind in kinds)
    return F.regexp_extract(
        url, f"{_SITE}(?:{prefix_pattern})({_PART_PATTERNS[name]})", 2
    )


def _parse_game_date(game_id: Column) -> Column:
    return date_from_parts(
        game_id.substr(1, 4), game_id.substr(5, 2), game_id.substr(7, 2)
    )


DAY_INDEX = PageKind("day_index", "/boxscores/?month={m}&year={y}&day={d}")
SHOT_CHART = PageKind("shot_chart", "/boxscores/shot-chart/{game}.html")
PLAYS = PageKind("plays", "/boxscores/pbp/{game}.html")
BOX = PageKind("box", "/boxscores/{game}.html")
TEAM = PageKind("team", "/teams/{team}/{year}.html")
PLAYER = PageKind("player", "/players/{initial}/{slug}.html")
GAME_LOG = PageKind("game_log", "/players/{initial}/{slug}/gamelog/{year}")
PLAYOFF_LOG = PageKind("playoff_log", "/players/{initial}/{slug}/gamelog-playoffs")
SPLITS = PageKind("splits", "/players/{initial}/{slug}/splits/{year}")
RATINGS = PageKind("ratings", "/leagues/PRO_{year}_ratings.html")
MONTH = PageKind("month", "/leagues/PRO_{year}_games-{month}.html")
ALL_STAR = PageKind("all_star", "/allstar/PRO_{year}.html")
DRAFT = PageKind("draft", "/draft/PRO_{year}.html")
INJURIES = PageKind("injuries", "/friv/injuries.fcgi")
STANDINGS = PageKind("standings", "/friv/standings.fcgi?month={m}&day={d}&year={y}")

PAGE_KINDS = (
    DAY_INDEX,
    SHOT_CHART,
    PLAYS,
    BOX,
    TEAM,
    PLAYER,
    GAME_LOG,
    PLAYOFF_LOG,
    SPLITS,
    RATINGS,
    MONTH,
    ALL_STAR,
    DRAFT,
    INJURIES,
    STANDINGS,
)
OTHER = "other"


def classify_url(url: Column, kinds: Sequence[PageKind] = ()) -> Column:
    """Return the name of the URL's page kind among `kinds` (all kinds by default), or `other` if none matches."""
    return F.coalesce(
        *(F.when(kind.matches(url), kind.name) for kind in kinds or PAGE_KINDS),
        F.lit(OTHER),
    )


def extract_url_keys(url: Column, kind_name: Column) -> dict[str, Column]:
    """Extract `team`, `page_year`, `slug` and `page_date` from any URL; keys that its page kind lacks are null.

    For game pages, `team` is the home team.
    """

    def get_part(name: str) -> Column:
        kinds = [kind for kind in PAGE_KINDS if name in kind.parts]
        return F.when(
            kind_name.isin([kind.name for kind in kinds]),
            _extract_part(url, name, kinds),
        )

    return {
        "team": F.coalesce(get_part("team"), get_part("game").substr(-3, 3)),
        "page_year": get_part("year").try_cast("int"),
        "slug": get_part("slug"),
        "page_date": F.coalesce(
            _parse_game_date(get_part("game")), date_from_parts(*map(get_part, "ymd"))
        ),
    }
