"""Name and page matching, on made-up names that collide far more often than real ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtmart.matching.games import with_game_path
from courtmart.matching.players import (
    player_page_index,
    with_catalog_match,
    with_player_page,
)
from courtmart.matching.rosters import to_roster_spelling
from courtmart.matching.variants import cluster_name_variants, suggest_spellings
from tests.brute_force import names as slow
from tests.builders import DAY, SITE, day_index, fetches
from tests.support import assert_same_rows, make_df


def page_index(spark, headings: dict[str, str | None]):
    pages = {
        path: f"<span>Menu</span><h1><span>{name}</span></h1>" if name else "<h1>"
        for path, name in headings.items()
    }
    return player_page_index(make_df(spark, "site_pages", fetches(pages)))


def test_typed_names_are_folded_but_the_catalogue_is_not(spark):
    catalog = make_df(
        spark,
        "name_catalog",
        [(7, "Ivo Marin"), (3, "IVO MARIC"), (9, "Zoë Quill"), (1, None)],
    )
    expected = [
        ("ivo marić", 3, "IVO MARIC", 0),
        ("Ivo Marik", 3, "IVO MARIC", 1),
        ("Zoë Quill", 9, "Zoë Quill", 1),
        ("Tom Reed", None, None, None),
        (None, None, None, None),
    ]
    typed = make_df(spark, "name string", [row[:1] for row in expected])
    assert_same_rows(with_catalog_match(typed, "name", catalog), expected)


def test_page_search_ends_where_a_walk_through_the_pages_would(spark):
    draw = random.Random(3)
    first_names = ["Al", "Alf", "Ála", "A", "A1", "Bo"]
    surnames = ["de", "la", "o'x", "Kroon", "Kroons", "Vy"]
    typed = {
        " ".join(
            [draw.choice(first_names), *draw.choices(surnames, k=draw.randint(0, 3))]
        )
        for _ in range(1500)
    }
    headings = {}
    for first_name, *surname in map(slow.words, sorted(typed)):
        for number in range(1, 5):
            if surname and draw.random() < 0.5:
                headings[slow.page_path(first_name, surname, number)] = draw.choice(
                    [*first_names, first_name, None]
                )
    headings |= {
        slow.page_path("zed", ["long"], number): "Zeb Long" for number in range(1, 104)
    }
    headings[slow.page_path("zed", ["long"], 104)] = "Zed Long"

    requests = [(SITE, name) for name in (*typed, "Zed Long", None)] + [
        ("elsewhere", "Zed Long"),
        (None, "Zed Long"),
    ]
    found = with_player_page(
        make_df(spark, "site string, name string", requests),
        "name",
        page_index(spark, headings),
    )
    expected = [
        (site, name, slow.find_page(name, headings if site == SITE else {}))
        for site, name in requests
    ]
    assert {path[-7:-5] for _, _, path in expected if path} == {"01", "02", "03", "04"}
    assert_same_rows(found.select("site", "name", "page_path"), expected)


def test_an_alias_overrides_the_page_search(spark):
    index = page_index(
        spark,
        {"/players/o/oldro01.html": "Max New", "/players/n/newma01.html": "Max New"},
    )
    paths = [None, "/players/o/oldro01.html", "/players/n/newma01.html"]
    aliases = make_df(
        spark,
        "player_aliases",
        [(number, SITE, "Máx New", path) for number, path in enumerate(paths)],
    )
    names = make_df(
        spark, "site string, typed string", [(SITE, "Max New"), (SITE, "max new")]
    )
    found = with_player_page(names, "typed", index, aliases)
    assert_same_rows(
        found.select("typed", "player_page_id"), [("Max New", 1), ("max new", 2)]
    )


def test_only_unusual_names_are_respelled(spark):
    cases = [
        ("Ivo Marić", ["Al Bo", "Ivo Maric Jr.", "Ivo Marin"], "Ivo Maric Jr."),
        ("Ivo Maric", ["Ivo Maric Jr."], "Ivo Maric"),
        ("Ž.", ["Al Bo"], "Ž."),
        ("Ivo Marić", [], "Ivo Marić"),
        ("Ivo Marić", None, "Ivo Marić"),
        (None, ["Al Bo"], None),
    ]
    rows = make_df(
        spark, "name string, roster array<string>", [case[:2] for case in cases]
    )
    assert_same_rows(
        rows.withColumn("player", to_roster_spelling(F.col("name"), F.col("roster"))),
        cases,
    )


def test_a_game_takes_the_first_box_link_of_either_team_in_a_summary(spark):
    index = "<a href='/boxscores/outsideAAA'></a><table class='teams_past'><tr><td><a href='/boxscores/oldAAA'></table>"
    index += day_index(
        "/teams/AAA/2025.html", "/boxscores/firstBBB", "/boxscores/secondAAA"
    )
    pages = make_df(
        spark, "site_pages", fetches({"/boxscores/?month=1&year=2025&day=4": index})
    )
    expected = [
        (SITE, DAY, "AAA", "BBB", "/boxscores/firstBBB"),
        (SITE, DAY, "CCC", "AAA", "/boxscores/secondAAA"),
        (SITE, DAY, "AAA", None, None),
        (SITE, DAY, "aaa", "CCC", None),
        ("elsewhere", DAY, "AAA", "BBB", None),
    ]
    games = make_df(
        spark,
        "site string, game_date date, home_team string, away_team string",
        [row[:4] for row in expected],
    )
    assert_same_rows(with_game_path(games, pages), expected)


def test_spelling_clusters_equal_those_from_comparing_all_pairs(spark):
    draw = random.Random(4)
    sightings = [
        (
            "".join(draw.choices("abÁcdß ", k=draw.randint(0, 6))),
            draw.choice(["AAA", "AAA", "BBB", "CCC", "NaN", None]),
        )
        for _ in range(400)
    ] + [("Same Name", "AAA"), ("SAME NAME", "BBB"), (None, "AAA"), ("NaN", "AAA")]
    rosters = make_df(spark, "player string, team string", sightings[::2])
    shots = make_df(spark, "player string, player_team string", sightings[1::2] * 2)
    assert_same_rows(
        cluster_name_variants(rosters, shots), slow.spelling_clusters(sightings)
    )


def test_a_spelling_is_suggested_only_if_one_teammate_fits(spark):
    rosters = make_df(
        spark,
        "player string, team string",
        [("Ivo Maric", "AAA"), ("Al Bora", "AAA"), ("Al Bore", "AAA")],
    )
    shooters = [
        ("Ivo Marić", "AAA"),
        ("Ivo Marić", "AAA"),
        ("Ivo Marić", "BBB"),
        ("Al Bor", "AAA"),
        ("Ivo Maric", "AAA"),
    ]
    assert_same_rows(
        suggest_spellings(
            rosters, make_df(spark, "player string, player_team string", shooters)
        ),
        [
            ("Ivo Marić", "AAA", 2, "Ivo Maric"),
            ("Ivo Marić", "BBB", 1, None),
            ("Al Bor", "AAA", 1, None),
        ],
    )
