"""Row-by-row reference implementations of the page jobs. Query methods return the expected rows of the same-named query."""

from __future__ import annotations

import datetime
import re
from collections import Counter, defaultdict
from functools import cached_property

from tests.brute_force import names
from tests.brute_force.documents import Record, Table, parse

GAME = r"(?P<game>(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)0(?P<team>[A-Z0-9]{3}))\.html"
PLAYER_PATTERN = r"/players/[a-z]/(?P<slug>[a-z]+\d+)"
YEAR_PATTERN = r"(?P<year>\d{4})"
PAGE_KIND_PATTERNS = {
    "day_index": r"/boxscores/\?month=(?P<m>\d\d?)&year=(?P<y>\d{4})&day=(?P<d>\d\d?)",
    "shot_chart": f"/boxscores/shot-chart/{GAME}",
    "plays": f"/boxscores/pbp/{GAME}",
    "box": f"/boxscores/{GAME}",
    "team": rf"/teams/(?P<team>[A-Z0-9]{{3}})/{YEAR_PATTERN}\.html",
    "player": rf"{PLAYER_PATTERN}\.html",
    "game_log": f"{PLAYER_PATTERN}/gamelog/{YEAR_PATTERN}",
    "playoff_log": f"{PLAYER_PATTERN}/gamelog-playoffs",
    "splits": f"{PLAYER_PATTERN}/splits/{YEAR_PATTERN}",
    "ratings": rf"/leagues/PRO_{YEAR_PATTERN}_ratings\.html",
    "month": rf"/leagues/PRO_{YEAR_PATTERN}_games-(?P<month>[a-z]+(-\d{{4}})?)\.html",
    "all_star": rf"/allstar/PRO_{YEAR_PATTERN}\.html",
    "draft": rf"/draft/PRO_{YEAR_PATTERN}\.html",
    "injuries": r"/friv/injuries\.fcgi",
    "standings": r"/friv/standings\.fcgi\?month=(?P<m>\d\d?)&day=(?P<d>\d\d?)&year=(?P<y>\d{4})",
}
FORMATS = [
    (prefix + name, name.upper(), bool(prefix))
    for name in ("per_game", "totals", "advanced", "per_minute", "per_poss")
    for prefix in ("", "playoffs_")
]
GROUPS = ("Totals", "Shooting", "Per Game", "Advanced")
EXTRA_HEADERS = "Unnamed|Notes|Start|Attend|Arena"
GAME_HEADERS = {"Date", "Visitor/Neutral", "PTS", "Home/Neutral", "PTS.1"}
ISO = "%Y-%m-%d"
WEEKDAY = "%a, %b %d, %Y"
SPELLED = "%B %d, %Y"


def parse_date(text, *formats):
    for fmt in formats:
        try:
            return datetime.datetime.strptime(text or "", fmt).date()
        except ValueError:
            pass
    return None


def whole(text):
    return int(text) if text and text.isdigit() and int(text) < 2**31 else None


def number(text):
    return float(text) if re.fullmatch(r"-?\d*\.?\d+", text or "") else None


def parse_numeric(parser, text):
    return parser(text and text.replace(",", ""))


def parse_seconds(text):
    match = re.fullmatch(r"(\d+)(?::([0-5]\d))?", text or "")
    return match and whole(str(int(match[1]) * 60 + int(match[2] or 0)))


def pivot_stats(rows, stat_index):
    """Pivot long-format rows into one record of stats per group, keyed by the remaining columns."""
    records = defaultdict(Record)
    for *keys, text in rows:
        records[(*keys[:stat_index], *keys[stat_index + 1 :])][keys[stat_index]] = text
    return records


def unpivot_stats(record, exclude, renames=None):
    renames = {
        header: name for header, name in (renames or {}).items() if name not in record
    }
    return [
        (renames.get(header, header), text)
        for header, text in record.items()
        if header not in exclude
    ]


def unpivot_grouped_stats(table, record):
    stats = {}
    for group, label, text in zip(table.groups or (), table.labels, record.values()):
        if group in GROUPS:
            stats.setdefault((group.upper().replace(" ", "_"), label), text)
    return stats.items()


class Page:
    def __init__(self, page_id, url, fetched_at, html):
        self.id = page_id
        self.url = url
        self.fetched_at = fetched_at
        self.html = html
        url_match = re.fullmatch("(?s)https://([^/]*)(/.*)", url)
        self.site, self.path = url_match.groups() if url_match else (None, "")
        matches = (
            (kind, re.fullmatch(pattern, self.path))
            for kind, pattern in PAGE_KIND_PATTERNS.items()
        )
        self.kind, self.parts = next(
            ((kind, match.groupdict()) for kind, match in matches if match),
            ("other", {}),
        )
        self.team, self.slug, self.year = (
            self.parts.get("team"),
            self.parts.get("slug"),
            whole(self.parts.get("year")),
        )
        self.date = parse_date(
            "-".join(self.parts.get(part, "") for part in "ymd"), ISO
        )

    @cached_property
    def root(self):
        return parse(self.html)

    @cached_property
    def tables(self):
        return [Table(node) for node in self.root.descendants("table")]

    def table(self, table_id=None):
        return next(
            (table for table in self.tables if table_id in (None, table.id)), None
        )

    def records(self, table_id=None):
        table = self.table(table_id)
        return table.records() if table else []

    @cached_property
    def roster(self):
        return [
            record["Player"] for _, record in self.records("roster") if record["Player"]
        ]

    @cached_property
    def courts(self):
        ids = {
            div: div.attributes.get("id", "") for div in self.root.descendants("div")
        }
        return {
            div: div_id[6:]
            for div, div_id in ids.items()
            if re.fullmatch("shots-[A-Z0-9]{3}", div_id)
        }

    @cached_property
    def shots(self):
        rows = []
        for div in self.root.descendants("div"):
            team = next(
                (self.courts[node] for node in div.ancestors() if node in self.courts),
                None,
            )
            if team and {"style", "tip"} <= div.attributes.keys():
                player, quarter, clock, distance, value, outcome = parse_shot_tooltip(
                    div.attributes["tip"]
                )
                x, y = parse_shot_position(div.attributes["style"])
                rows.append(
                    (
                        len(rows) + 1,
                        team,
                        player,
                        quarter,
                        clock,
                        x,
                        y,
                        distance,
                        value,
                        outcome,
                    )
                )
        return rows

    @cached_property
    def plays(self):
        rows, period = [], "1"
        for row_no, record in self.records("pbp"):
            time = record["Time"]
            cells = [*record.values(), *[None] * 6]
            if time in ("2nd Q", "3rd Q", "4th Q"):
                period = time[0]
            elif "OT" in (time or ""):
                period = time[0] + "OT"
            if re.fullmatch(r"\d+-\d+", record["Score"] or ""):
                period_no = (
                    int(period[0]) + 4 * (len(period) > 1)
                    if period[0].isdigit()
                    else None
                )
                rows.append(
                    (
                        row_no,
                        period,
                        period_no,
                        time,
                        cells[1],
                        cells[5],
                        *map(int, record["Score"].split("-")),
                    )
                )
        return rows

    @cached_property
    def heading(self):
        title = next(self.root.descendants("h1"), None)
        return (
            next((span.text for span in title.descendants("span")), None)
            if title
            else None
        )


def parse_shot_position(style):
    pixels = [
        number(prop.partition(":")[2].partition("px")[0].strip())
        for prop in style.split(";")[:2]
        if "px" in prop
    ]
    if len(pixels) < 2 or None in pixels:
        return None, None
    return f"{pixels[1] / 500 * 50!r:.4} ft", f"{pixels[0] / 472 * 47!r:.4} ft"


def parse_shot_tooltip(tooltip):
    time_text, _, shot_text = tooltip.partition(" remaining<br>")
    time = re.fullmatch(r"(\d)[a-z][a-z] quarter, (\S*)", time_text)
    shot = re.match(r"(?s)(.*) (made|missed) (\d)-pointer from (\d* ft)", shot_text)
    if not (time and shot):
        return (None,) * 6
    return (
        shot[1],
        int(time[1]),
        time[2],
        shot[4],
        int(shot[3]),
        {"made": "MAKE", "missed": "MISS"}[shot[2]],
    )


class SiteReference:
    """Compute expected results from the landed tables, queried via the `sql` callable, and staged `schedule` tuples."""

    def __init__(self, sql, schedule):
        self.sql = sql
        self.fetches = [
            Page(*row)
            for row in sql(
                "SELECT page_id, url, fetched_at, html FROM site_pages WHERE http_status = 200 AND html IS NOT NULL "
                "ORDER BY fetched_at, page_id"
            )
        ]
        self.current = {page.url: page for page in self.fetches}
        self.codes = dict(
            sql("SELECT team_name, team_code FROM team_names WHERE name_kind = 'upper'")
        )
        self.clubs = {
            code
            for (code,) in sql(
                "SELECT team_code FROM team_names WHERE name_kind = 'current'"
            )
        }
        self.catalog = sql("SELECT row_no, full_name FROM name_catalog")
        self.requests = sql(
            "SELECT DISTINCT request_id, site, typed_name FROM name_requests"
        )
        self.sightings = sql(
            "SELECT player, team FROM staged_rosters UNION SELECT player, player_team FROM staged_shots"
        )
        self.games = [
            (site, date, home, away) for site, _, date, home, away, *_ in schedule
        ]

    def pages(self, *kinds):
        return [
            page for page in self.current.values() if not kinds or page.kind in kinds
        ]

    def page(self, site, path):
        return self.current.get(f"https://{site}{path}")

    def page_keys(self):
        return [
            (p.id, p.url, p.site, p.kind, p.team, p.year, p.slug, p.date)
            for p in self.pages()
        ]

    def html_table_extract(self):
        for page in self.pages():
            for table_no, table in enumerate(page.tables, start=1):
                for row_no, cells in enumerate(table.rows, start=1):
                    yield page.id, table_no, row_no, table.id, table.groups, table.headers, cells

    def html_element_extract(self):
        required = {"a": {"href"}, "h1": set(), "h2": set(), "div": {"style", "tip"}}
        for page in self.pages():
            nodes = [
                node
                for node in page.root.descendants(*required)
                if required[node.tag] <= node.attributes.keys()
            ]
            for element_no, node in enumerate(nodes, start=1):
                ancestor_ids = (
                    a.attributes["id"]
                    for a in node.ancestors()
                    if a.tag in ("div", "table") and "id" in a.attributes
                )
                attributes = map(node.attributes.get, ("href", "style", "tip"))
                yield page.id, element_no, node.tag, next(
                    ancestor_ids, None
                ), *attributes, node.text

    def rosters(self):
        for page in self.pages("team"):
            for row_no, record in page.records("roster"):
                if len(record) == 9 and (cells := list(record.values()))[1]:
                    cells[1] = names.match_roster_spelling(cells[1], page.roster)[0]
                    cells[5], cells[6] = (
                        parse_date(cells[5], SPELLED, WEEKDAY, ISO),
                        (cells[6] or "").upper(),
                    )
                    yield page.id, row_no, page.team, page.year, *cells

    def _labelled(self, table_id, labels, select_rows):
        for page in self.pages("team"):
            rows = select_rows(
                [list(record.items()) for _, record in page.records(table_id)]
            )
            for data_format, label in zip(
                ("TOTALS", "RANK", "PER_GAME", "YEAR/YEAR"), labels
            ):
                for stat, text in next(
                    (row[1:] for row in rows if row[0][1] == label), ()
                ):
                    yield page.id, data_format, stat, page.team, page.year, text

    def _side(self, label, above):
        def select_rows(rows):
            separators = [i for i, row in enumerate(rows) if row[0][1] == "Opponent"]
            return (
                (rows[: separators[0]] if above else rows[separators[0] :])
                if separators
                else []
            )

        return self._labelled(
            "team_and_opponent",
            (label, "Lg Rank", f"{label}/G", "Year/Year"),
            select_rows,
        )

    def team_stats(self):
        return self._side("Team", above=True)

    def opponent_stats(self):
        return self._side("Opponent", above=False)

    def team_misc(self):
        for page_id, data_format, stat, *rest in self._labelled(
            "team_misc", ("Team", "Lg Rank"), list
        ):
            yield page_id, data_format, (
                stat.upper() if stat in ("Arena", "Attendance") else stat
            ), *rest

    def roster_stats(self):
        for page in self.pages("team"):
            for table_id, data_format, playoffs in FORMATS:
                for row_no, record in page.records(table_id):
                    player = names.match_roster_spelling(record["Player"], page.roster)[
                        0
                    ]
                    for stat, text in unpivot_stats(
                        record,
                        ("Rk", "Player"),
                        {"Age": "AGE", "Tm": "TEAM", "Pos": "POS"},
                    ):
                        yield page.id, data_format, playoffs, row_no, stat, page.team, page.year, player, text

    def shot_charts(self):
        return [
            (page.id, *shot) for page in self.pages("shot_chart") for shot in page.shots
        ]

    def stream_shot_pages(self):
        for page in self.pages("shot_chart"):
            yield from (
                (page.id, shot[0], page.url, page.date, *shot[1:])
                for shot in page.shots
                if shot[3] is not None
            )

    def play_by_play(self):
        return [(page.id, *play) for page in self.pages("plays") for play in page.plays]

    def _boxes(self):
        for page in self.pages("box"):
            season = page.date and page.date.year + (page.date.month > 7)
            for table_id in {table.id or "" for table in page.tables}:
                if re.fullmatch(r"box-[A-Z0-9]{3}-(\w+-basic|game-advanced)", table_id):
                    _, team, period, stat_type = table_id.upper().split("-")
                    team_page = self.page(page.site, f"/teams/{team}/{season}.html")
                    roster = team_page.roster if team_page else []
                    yield page, team, season, period, stat_type, page.records(
                        table_id
                    ), roster

    def box_scores(self):
        for page, team, _, period, stat_type, records, roster in self._boxes():
            separator = next(
                (
                    row_no
                    for row_no, record in records
                    if record["Starters"] == "Reserves"
                ),
                None,
            )
            for row_no, record in records:
                player = names.match_roster_spelling(record["Starters"], roster)[0]
                for stat, text in (
                    unpivot_stats(record, ("Starters",), {"Tm": "TEAM"})
                    if row_no != separator
                    else ()
                ):
                    yield page.id, team, period, stat_type, row_no, stat, page.date, player, text

    def roster_name_match(self):
        return {
            (
                page.site,
                team,
                season,
                record["Starters"],
                *names.match_roster_spelling(record["Starters"], roster),
            )
            for page, team, season, period, stat_type, records, roster in self._boxes()
            for _, record in records
            if (period, stat_type) == ("GAME", "BASIC") and record["Starters"]
        }

    def box_shot_reconciliation(self):
        charts = {
            box.id: self.page(
                box.site, f"/boxscores/shot-chart/{box.parts['game']}.html"
            )
            for box in self.pages("box")
        }
        counts = defaultdict(Counter)
        for (
            page_id,
            team,
            period,
            stat_type,
            _,
            stat,
            _,
            player,
            text,
        ) in self.box_scores():
            if (
                charts[page_id]
                and (period, stat_type) == ("GAME", "BASIC")
                and player not in (None, "Team Totals")
            ):
                counts[page_id, team, player][stat] += whole(text) or 0
        for page_id, chart in charts.items():
            for _, team, player, *_, outcome in chart.shots if chart else ():
                if player is not None:
                    counts[page_id, team, player].update(["markers", outcome])
        for key, count in counts.items():
            box_totals = (count["FG"], count["FGA"])
            chart_totals = (count["MAKE"], count["markers"])
            yield *key, *box_totals, *chart_totals, box_totals == chart_totals

    def player_stats(self):
        renames = {
            "Age": "AGE",
            "Tm": "TEAM",
            "Lg": "LEAGUE",
            "Pos": "POS",
            "Awards": "AWARDS",
        }
        renames |= {"FG.1": "FG%", "eFG": "eFG%", "FT.1": "FT%"}
        for page in self.pages("player"):
            for table_id, stat_type, playoffs in FORMATS:
                records = page.records(table_id)
                career_row_no = next(
                    (
                        row_no
                        for row_no, record in records
                        if record["Season"] == "Career"
                    ),
                    None,
                )
                for row_no, record in (
                    records[: career_row_no - 1] + records[career_row_no + 1 :]
                    if career_row_no
                    else ()
                ):
                    details = (
                        page.site,
                        page.slug,
                        row_no > career_row_no,
                        record["Season"],
                    )
                    for stat, text in unpivot_stats(record, ("Season",), renames):
                        yield page.id, stat_type, playoffs, row_no, stat, *details, text

    def player_totals_wide(self):
        seasons = defaultdict(dict)
        for (
            page_id,
            stat_type,
            playoffs,
            row_no,
            stat,
            site,
            slug,
            is_career,
            label,
            text,
        ) in self.player_stats():
            if stat_type == "TOTALS" and not is_career:
                seasons[page_id, playoffs, row_no, site, slug, label][stat] = text
        for key, stats in seasons.items():
            counts = [
                whole((stats.get(stat) or "").replace(",", ""))
                for stat in ("G", "MP", "FG", "FGA", "3P", "3PA", "PTS")
            ]
            yield *key, stats.get("TEAM"), *counts[:4], number(
                stats.get("FG%")
            ), *counts[4:], stats.get("AWARDS")

    def game_logs(self):
        renames = {"Age": "AGE", "GmSc": "GAME_SCORE", "Series": "SERIES"}
        for page in self.pages("game_log", "playoff_log"):
            playoffs = page.kind == "playoff_log"
            for row_no, record in page.records(
                "pgl_basic_playoffs" if playoffs else "pgl_basic"
            ):
                venue_col = list(record)[5]
                result_col = list(record)[7]
                home_away = "AWAY" if record[venue_col] == "@" else "HOME"
                game = (
                    parse_date(record["Date"], ISO),
                    record["Tm"],
                    record["Opp"],
                    home_away,
                    record[result_col],
                )
                for stat, text in unpivot_stats(
                    record,
                    ("Rk", "G", "Date", "Tm", "Opp", venue_col, result_col),
                    renames,
                ):
                    if record["Rk"] != "Rk":
                        yield page.id, row_no, stat, page.slug, page.year, playoffs, *game, text

    def player_splits(self):
        for page in self.pages("splits"):
            split = None
            for row_no, record in page.records():
                split = record["Split"] or split
                value = record["Value"]
                if value and "Total" not in value and "Value" not in value:
                    for (group, stat), text in unpivot_grouped_stats(
                        page.table(), record
                    ):
                        yield page.id, row_no, group, stat, page.slug, page.year, split, value, text

    def team_ratings(self):
        for page in self.pages("ratings"):
            for row_no, record in page.records("ratings"):
                if (
                    all(record.values())
                    and record["Rk"] != "Rk"
                    and (team := self.codes.get(record["Team"].upper()))
                ):
                    for stat, text in unpivot_stats(record, ("Team",)):
                        yield page.id, row_no, stat.upper(), page.site, format_season(
                            page.year
                        ), team, text

    def draft_classes(self):
        for page in self.pages("draft"):
            for row_no, record in page.records():
                if not re.fullmatch(r"|Player|Round \d+", record["Player"] or ""):
                    pick = (
                        whole(record["Pk"]),
                        record["Tm"],
                        record["Player"],
                        record["College"],
                        whole(record["Yrs"]),
                    )
                    for (group, stat), text in unpivot_grouped_stats(
                        page.table(), record
                    ):
                        yield page.id, row_no, f"{group}_{stat}", page.year, *pick, text

    def _injuries(self, page):
        for row_no, record in page.records():
            team = self.codes.get((record["Team"] or "").upper())
            if team and record["Player"] != "Player":
                status, _, rest = (record["Description"] or "").partition("(")
                injury, close_paren, rest = rest.partition(")")
                _, dash, note = rest.partition("-")
                fields = (
                    (status.strip(), injury.strip(), note.strip() if dash else None)
                    if close_paren
                    else (None,) * 3
                )
                yield page.id, row_no, record["Player"], team, parse_date(
                    record["Update"], WEEKDAY, SPELLED, ISO
                ), *fields

    def injury_report(self):
        return [row for page in self.pages("injuries") for row in self._injuries(page)]

    def injury_spells(self):
        spells, open_spells = [], defaultdict(dict)
        for page in (
            page for page in self.fetches if page.kind == "injuries" and page.tables
        ):
            snapshot = {
                (row[2], row[3]): row[6]
                for row in reversed(list(self._injuries(page)))
                if row[2] is not None
            }
            for player_key in open_spells[page.site].keys() - snapshot.keys():
                open_spells[page.site].pop(player_key)["cleared"] = page.fetched_at
            for player_key, injury in snapshot.items():
                if player_key not in open_spells[page.site]:
                    spells.append(
                        {
                            "start": (page.id, *player_key, injury),
                            "seen": [],
                            "cleared": None,
                        }
                    )
                    open_spells[page.site][player_key] = spells[-1]
                open_spells[page.site][player_key]["seen"].append(page.fetched_at)
        return [
            (*s["start"], s["seen"][0], s["seen"][-1], s["cleared"], len(s["seen"]))
            for s in spells
        ]

    def standings(self):
        for page in self.pages("standings"):
            if page.table("standings_e") and page.table("standings_w"):
                for conference in ("EASTERN_CONF", "WESTERN_CONF"):
                    for row_no, record in page.records(
                        f"standings_{conference[0].lower()}"
                    ):
                        wins, losses, *expected = (
                            whole(record[header]) for header in ("W", "L", "PW", "PL")
                        )
                        win_pct, *points = (
                            number(record[header])
                            for header in ("W/L%", "PS/G", "PA/G")
                        )
                        team = (
                            next(iter(record.values())),
                            wins,
                            losses,
                            win_pct,
                            record["GB"],
                            *expected,
                            *points,
                        )
                        yield page.id, conference, row_no, page.site, page.date, *team

    def season_schedule(self):
        common_months = ["november", "december", "january", "february", "march"]
        for site, season in {(page.site, page.year) for page in self.pages("month")}:
            months = ["october", *common_months, "april", "may", "june"]
            if season == 2020:
                months = [
                    "october-2019",
                    *common_months,
                    "july",
                    "august",
                    "september",
                    "october-2020",
                ]
            rows = []
            for page in filter(
                None,
                (
                    self.page(site, f"/leagues/PRO_{season}_games-{month}.html")
                    for month in months
                ),
            ):
                for _, record in page.records("schedule"):
                    row = [
                        record[header]
                        for header in (
                            "Date",
                            "Visitor/Neutral",
                            "PTS",
                            "Home/Neutral",
                            "PTS.1",
                        )
                    ]
                    game_cells = [
                        text
                        for header, text in record.items()
                        if not re.search(EXTRA_HEADERS, header)
                    ]
                    row = game_cells if len(game_cells) == 5 else row
                    is_duplicate = any(
                        (row[0], row[1], row[3]) == (seen[0], seen[1], seen[3])
                        for seen in rows
                    )
                    if (len(game_cells) == 5 or GAME_HEADERS <= record.keys()) and not (
                        season == 1953 and is_duplicate
                    ):
                        rows.append(row)
            if season == 2020:
                rows.sort(
                    key=lambda row: parse_date(row[0], WEEKDAY) or datetime.date.max
                )
            game_no, playoffs = 0, False
            for text, visitor, visitor_pts, home, home_pts in rows:
                date = parse_date(text, WEEKDAY)
                playoffs |= (
                    date == datetime.date(2020, 8, 17)
                    if season == 2020
                    else text == "Playoffs"
                )
                if text != "Playoffs":
                    game_no += 1
                    yield site, season, game_no, playoffs, date, visitor, whole(
                        visitor_pts
                    ), home, whole(home_pts)

    def _all_star_games(self):
        for page in self.pages("all_star"):
            headings = [
                h2.text
                for h2 in page.root.descendants("h2")
                if h2.parent.is_a("div", "section_heading")
            ]
            sides = []
            for side, table in zip(headings[1:3], page.tables[1:3]):
                records = [record for _, record in table.records()]
                for header, marker in (("Starters", "Reserves"), ("MP", "Totals")):
                    separators = [
                        i
                        for i, record in enumerate(records)
                        if record[header] == marker
                    ]
                    records = (
                        records[: separators[0]] + records[separators[0] + 1 :]
                        if separators
                        else []
                    )
                if records:
                    sides.append((side, records[:-1]))
            if len(sides) == 2 and 1951 <= page.year <= 2025:
                yield page, sides

    def all_star_absentees(self):
        for page, sides in self._all_star_games():
            players = {
                (side, names.strip_accents(record["Starters"]))
                for side, records in sides
                for record in records
            }
            notes = [
                d
                for d in page.root.descendants("div")
                if d.parent.is_a("li") and d.parent.parent.is_a("ul", "page_index")
            ]
            for note in notes[:1]:
                linked_players = [
                    names.strip_accents(link.text)
                    for link in note.descendants("a")
                    if link.parent is note
                ]
                player_sides = [
                    part.partition(")")[0] for part in note.text.split("(")[1:]
                ]
                for link_no, (player, side) in enumerate(
                    zip(linked_players, player_sides), start=1
                ):
                    if side in dict(sides) and (side, player) not in players:
                        yield page.id, link_no, page.year, side, player, self._team_of(
                            page, player
                        )

    def _team_of(self, game_page, player):
        page = self._player_page(
            game_page.site, names.find_nearest_name(player, self.catalog)[1]
        )
        records = [record for _, record in page.records("per_game")] if page else []
        seasons = [record["Season"] for record in records]
        season_records = (
            records[: seasons.index("Career")] if "Career" in seasons else []
        )
        return next(
            (
                record["Tm"]
                for record in season_records
                if record["Season"] == format_season(game_page.year)
            ),
            None,
        )

    def all_star_box_scores(self):
        for page, sides in self._all_star_games():
            for side, records in sides:
                for record in records:
                    for stat, text in unpivot_stats(record, ("Starters", "Tm")):
                        yield page.id, page.year, side, names.strip_accents(
                            record["Starters"]
                        ), record["Tm"], True, stat, text
        for page_id, _, *absentee in self.all_star_absentees():
            yield page_id, *absentee, False, None, None

    @cached_property
    def _headings(self):
        headings = defaultdict(dict)
        for page in self.pages():
            if page.path.startswith("/players/") and page.path.endswith(".html"):
                headings[page.site][page.path] = page.heading
        return headings

    def _player_page(self, site, name):
        return self.page(site, names.find_page(name, self._headings[site]))

    def player_slug(self):
        for row_no, name in self.catalog:
            words = names.words(name)
            yield row_no, names.strip_accents(name), (
                names.page_path(words[0], words[1:]) if words else None
            )

    @cached_property
    def _matches(self):
        return {
            name: names.find_nearest_name(name, self.catalog)
            for name in {name for _, _, name in self.requests}
        }

    def fuzzy_name_match(self):
        return [
            (request_id, *self._matches[name]) for request_id, _, name in self.requests
        ]

    def player_page_match(self):
        for request_id, site, name in self.requests:
            page = self._player_page(site, name)
            yield request_id, page and page.path, page and page.id

    def player_headshots(self):
        for request_id, site, name in self.requests:
            page = self._player_page(site, self._matches[name][1])
            image_url = (
                page
                and f"https://images.example/players/{page.path.split('/')[-1][:-5]}.jpg"
            )
            yield request_id, self._matches[name][1], page and page.path, image_url

    def name_variant_clusters(self):
        return names.spelling_clusters(self.sightings)

    def reclaimable_shots(self):
        clusters = {player: name for player, name, _ in self.name_variant_clusters()}
        rostered = set(self.sql("SELECT player, team FROM staged_rosters"))
        for player, team, shot_count in self.sql(
            "SELECT player, player_team, count(*) FROM staged_shots GROUP BY ALL"
        ):
            if player is not None and all(player != name for name, _ in rostered):
                teammates = {
                    name
                    for name, code in rostered
                    if team is not None and code == team and name in clusters
                }
                candidates = [
                    name for name in teammates if clusters[name] == clusters.get(player)
                ]
                yield player, team, shot_count, (
                    candidates[0] if len(candidates) == 1 else None
                )

    def requested_player_stats(self):
        seasons = defaultdict(list)
        for (
            page_id,
            stat_type,
            playoffs,
            row_no,
            stat,
            _,
            _,
            is_career,
            label,
            text,
        ) in self.player_stats():
            if (stat_type, playoffs, is_career) == ("PER_GAME", False, False):
                seasons[page_id].append((page_id, row_no, label, stat, text))
        for request_id, name, page in self._requested(".html"):
            yield from ((request_id, name, *row) for row in seasons[page.id])

    def _requested(self, *suffixes):
        rows = self.sql(
            "SELECT site, name, page_path FROM player_aliases ORDER BY alias_id DESC"
        )
        aliases = {
            (site, names.strip_accents(name)): path
            for site, name, path in rows
            if None not in (site, name, path)
        }
        for request_id, site, typed_name in self.requests:
            page = self._player_page(site, name := self._matches[typed_name][1])
            path = aliases.get(
                (site, names.strip_accents(name)), page.path if page else ""
            )
            for suffix in suffixes if path.endswith(".html") else ():
                if page := self.page(site, path[:-5] + suffix):
                    yield request_id, name, page

    def requested_game_logs(self):
        games = defaultdict(list)
        for (page_id, row_no, _, _, *game), stats in pivot_stats(
            self.game_logs(), 2
        ).items():
            started, *counts = (
                parse_numeric(whole, stats[name])
                for name in ("GS", "FG", "FGA", "TRB", "PTS")
            )
            metrics = (
                started,
                parse_seconds(stats["MP"]),
                *counts,
                parse_numeric(number, stats["GAME_SCORE"]),
            )
            games[page_id].append(
                (row_no, (*game, stats["AGE"], stats["SERIES"], *metrics))
            )
        for request_id, name, page in self._requested(
            "/gamelog/2025", "/gamelog-playoffs"
        ):
            yield from (
                (request_id, page.id, row_no, name, *game)
                for row_no, game in games[page.id]
            )

    def requested_player_splits(self):
        splits = defaultdict(list)
        for page_id, row_no, group, stat, _, _, *split in self.player_splits():
            splits[page_id, group].append((row_no, stat, split))
        for request_id, name, page in self._requested("/splits/2025"):
            yield from (
                (request_id, no, stat, name, page.id, *rest)
                for no, stat, rest in splits[page.id, "PER_GAME"]
            )

    def box_scores_wide(self):
        columns = "FG FGA FG% 3P 3PA FT FTA TRB TOV PF PTS TS% eFG% 3PAr FTr".split()
        for key, stats in pivot_stats(self.box_scores(), 5).items():
            absence_reason = (
                None
                if re.fullmatch(r"\d+(:[0-5]\d)?", stats["MP"] or "")
                else stats["MP"]
            )
            metrics = (
                parse_numeric(number if name[-1] in "%r" else whole, stats[name])
                for name in columns
            )
            yield *key, parse_seconds(stats["MP"]), absence_reason, *metrics

    def team_season_summary(self):
        sources = (
            self.team_misc(),
            self.team_stats(),
            self.opponent_stats(),
            self.team_ratings(),
        )
        misc, team_stats, opponent_stats, ratings = (
            pivot_stats(rows, 2) for rows in sources
        )
        player_stats = pivot_stats(self.roster_stats(), 4)
        roster_rows = list(self.rosters())
        for page in self.pages("team"):
            key, label = (
                page.id,
                "TOTALS",
                page.team,
                page.year,
            ), f"{page.year - 1}-{page.year % 100:02d}"
            rating = next(
                (
                    stats
                    for row, stats in ratings.items()
                    if row[2:] == (page.site, label, page.team)
                ),
                Record(),
            )
            totals = [
                row
                for row in player_stats
                if row[:3] == (*key[:2], False) and row[-1] not in (None, "Team Totals")
            ]
            points = [
                (row[-1], total)
                for row in totals
                if (total := parse_numeric(whole, player_stats[row]["PTS"])) is not None
            ]
            yield (
                *(page.id, page.site, page.team, page.year),
                *(
                    parse_numeric(whole, misc[key]["W"]),
                    parse_numeric(whole, misc[key]["L"]),
                    parse_numeric(number, misc[key]["Pace"]),
                ),
                *(misc[key]["ARENA"], parse_numeric(whole, misc[key]["ATTENDANCE"])),
                *(
                    parse_numeric(whole, team_stats[key]["PTS"]),
                    parse_numeric(whole, opponent_stats[key]["PTS"]),
                ),
                *(
                    parse_numeric(number, rating["ORTG"]),
                    parse_numeric(number, rating["DRTG"]),
                ),
                len({row[5] for row in roster_rows if row[0] == page.id}),
                *max(points, key=lambda entry: entry[1], default=(None, None)),
            )

    def scheduled_box_scores(self):
        rows_by_page = defaultdict(list)
        for (
            page_id,
            team,
            period,
            stat_type,
            row_no,
            stat,
            _,
            player,
            text,
        ) in self.box_scores():
            if (period, stat_type) == ("GAME", "BASIC"):
                rows_by_page[page_id].append((team, row_no, player, stat, text))
        for *game, path in self.game_page_match():
            if (page := self.page(game[0], path)) and set(game[2:]) <= {
                row[0] for row in rows_by_page[page.id]
            }:
                yield from (
                    (*game, *row) for row in rows_by_page[page.id] if row[0] in game[2:]
                )

    def column_layouts(self):
        layouts = defaultdict(lambda: defaultdict(list))
        for page in self.pages():
            for table in page.tables:
                normalized_id = table.id and re.sub("-[A-Z0-9]{3}-", "-TEAM-", table.id)
                layouts[page.kind, normalized_id][" | ".join(table.headers)].append(
                    page.id
                )
        for key, ids_by_layout in layouts.items():
            total = sum(map(len, ids_by_layout.values()))
            yield from (
                (*key, headers, len(ids), min(ids), len(ids) / total)
                for headers, ids in ids_by_layout.items()
            )

    def fetch_health(self):
        successful_ids = {page.id for page in self.fetches}
        outcomes = defaultdict(lambda: defaultdict(list))
        for row in self.sql(
            "SELECT page_id, url, fetched_at, '' FROM site_pages ORDER BY fetched_at, page_id"
        ):
            page = Page(*row)
            outcomes[page.site, page.kind][page.url].append(page.id in successful_ids)
        for key, by_url in outcomes.items():
            attempts = list(by_url.values())
            never_succeeded = sum(not any(a) for a in attempts)
            stale = sum(any(a) and not a[-1] for a in attempts)
            yield *key, len(attempts), sum(map(len, attempts)), sum(
                a.count(False) for a in attempts
            ), never_succeeded, stale

    def _game_path(self, site, date, home, away):
        index_page = self.page(
            site, f"/boxscores/?month={date.month}&year={date.year}&day={date.day}"
        )
        for link in (
            index_page.root.descendants("a")
            if index_page and None not in (home, away)
            else ()
        ):
            href = link.attributes.get("href", "")
            if "boxscores" in href and (home in href or away in href):
                if any(node.is_a("table", "teams") for node in link.ancestors()):
                    return href
        return None

    def _game_page(self, game, subpath):
        path = self._game_path(*game)
        return path and self.page(
            game[0], path.replace("/boxscores", f"/boxscores/{subpath}")
        )

    def _skip_reason(self, game):
        if None in game:
            return "unknown_team"
        if not self._game_path(*game):
            return "no_link"
        page = self._game_page(game, "shot-chart")
        return (
            "no_page"
            if not page
            else None if set(game[2:]) <= set(page.courts.values()) else "no_content"
        )

    def game_page_match(self):
        return {(*game, self._game_path(*game)) for game in self.games}

    def stage_shots(self):
        for game in self.games:
            if not self._skip_reason(game):
                page = self._game_page(game, "shot-chart")
                for marker_no, team, player, *shot in page.shots:
                    if team in game[2:] and player is not None:
                        yield page.id, marker_no, *game[1:], team, player, *shot

    def stage_plays(self):
        for game in self.games:
            page = self._game_page(game, "pbp")
            for row_no, _, period_no, time, home_action, *rest in (
                page.plays if page else ()
            ):
                team = game[2] if home_action else game[3]
                yield page.id, row_no, *game[
                    1:
                ], team, period_no, time, home_action, *rest

    def stage_rosters(self):
        return [
            (*row[:3], *row[4:])
            for row in self.rosters()
            if row[3] == 2025 and row[2] in self.clubs
        ]

    def reject_bad_inputs(self):
        for game in set(self.games):
            if reason := self._skip_reason(game):
                yield "game", *game, None, reason
        fetched_teams = {page.team for page in self.pages("team") if page.year == 2025}
        for team in self.clubs - {row[2] for row in self.stage_rosters()}:
            yield "roster", None, None, None, None, team, (
                "no_content" if team in fetched_teams else "no_page"
            )


def format_season(year):
    return f"{year - 1}-{year % 100:02d}"
