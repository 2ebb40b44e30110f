"""Test data builders for the landed tables. All sites, teams and names are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

SITE = "league.example"
DAY = date(2025, 1, 4)


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 1, 5) + timedelta(hours=hours)


def fetches(pages: Mapping[str, str], site: str = SITE) -> list[tuple]:
    """Build one successful fetch row per (path, HTML) pair, with sequential IDs starting at 1."""
    return [
        (page_id, f"https://{site}{path}", timestamp_at(0), 200, html)
        for page_id, (path, html) in enumerate(pages.items(), 1)
    ]


def table(
    table_id: str,
    headers: Sequence[str],
    *rows: Sequence[object],
    groups: Sequence[str] = (),
) -> str:
    def render_row(cells: Sequence[object]) -> str:
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    header_html = (render_row(groups) if groups else "") + render_row(headers)
    return f"<table id='{table_id}'><thead>{header_html}</thead>{''.join(map(render_row, rows))}</table>"


def roster(*players: str) -> str:
    headers = ["No.", "Player", "Pos", "Ht", "Wt", "Birth Date", "", "Exp", "College"]
    return table(
        "roster",
        headers,
        *(
            ["00", name, "C", "6-7", 215, "March 3, 1998", "xa", "R", ""]
            for name in players
        ),
    )


def shot_marker_html(
    player: str, clock: str = "11:39.0", period: str = "1st quarter"
) -> str:
    tooltip = f"{period}, {clock} remaining<br>{player} made 2-pointer from 1 ft"
    return f'<div style="top:50px;left:240px;" tip="{tooltip}"></div>'


def shot_chart_html(**markers_by_team: Iterable[str]) -> str:
    return "".join(
        f"<div id='shots-{team}'>{''.join(markers)}</div>"
        for team, markers in markers_by_team.items()
    )


def day_index(*links: str) -> str:
    return "".join(
        f"<table class='big teams'><tr><td><a href='{link}'>Final</a></table>"
        for link in links
    )


def schedule_entry(home: str, away: str, day: object = DAY, **fields: object) -> dict:
    return {
        "gameDateEst": f"{day}T00:00:00Z",
        "homeTeam": {"teamName": home},
        "awayTeam": {"teamName": away},
        **fields,
    }


def feed(*entries: dict) -> str:
    return json.dumps(
        {"leagueSchedule": {"gameDates": [{"games": None}, {"games": entries}]}}
    )


def team_names(*codes: str) -> list[tuple]:
    """Build team name lookup rows, using the lowercase team code as the nickname."""
    formatters = {
        "nickname": str.lower,
        "current": "Club {}".format,
        "upper": "CLUB {}".format,
    }
    return [
        (format_name(code), kind, code, None)
        for code in codes
        for kind, format_name in formatters.items()
    ]


def game(**changes: object) -> dict:
    return {
        "loaded_at": timestamp_at(0),
        "game_date": DAY,
        "home_team": "AAA",
        "away_team": "BBB",
        **changes,
    }


def shot(row_id: int, **changes: object) -> dict:
    defaults = {
        "player_team": "AAA",
        "player": "Ivo Maric",
        "quarter_no": 1,
        "time_remaining": "11:39.0",
    }
    defaults |= {
        "x": "24.0 ft",
        "y": "5.0 ft",
        "distance": "1 ft",
        "shot_value": 2,
        "make_miss": "MAKE",
    }
    return game(row_id=row_id, **defaults | changes)


def play_row(
    row_id: int, home_score: int | None, away_score: int | None, **changes: object
) -> dict:
    defaults = {
        "quarter_no": 1,
        "time_remaining": "5:00.0",
        "home_score": home_score,
        "away_score": away_score,
    }
    return game(row_id=row_id, **defaults | changes)
