"""Brute-force reference implementations of name matching."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from itertools import combinations

ASCII_TRANSLATION = str.maketrans(
    {"đ": "d", "ø": "o", "ł": "l", "ı": "i", "ß": "ss", "Đ": "D", "Ø": "O", "Ł": "L"}
)


def strip_accents(name):
    if name is None:
        return None
    chars = (
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return "".join(chars).translate(ASCII_TRANSLATION)


def words(name):
    return [word for word in strip_accents(name or "").lower().split(" ") if word]


def page_path(first_name, surname_words, suffix=1):
    surname = "".join(surname_words)
    return (
        f"/players/{surname[0]}/{surname[:5]}{first_name[:2]}{suffix:02d}.html"
        if surname
        else None
    )


def edit_distance(left, right, max_edits):
    """Return the Levenshtein distance. Distances above `max_edits` may be reported as `max_edits + 1`."""
    if (
        abs(len(left) - len(right)) > max_edits
        or len(set(left) - set(right)) > max_edits
    ):
        return max_edits + 1
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_char != right_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_nearest_name(name, catalog, max_edits=4):
    """Return the row number, name and edit distance of the closest `(row_no, full_name)` pair within `max_edits`."""
    if name is None:
        return None, None, None
    text = strip_accents(name).lower()
    scored = [
        (edit_distance(text, candidate.lower(), max_edits), i, candidate)
        for i, candidate in catalog
        if candidate is not None
    ]
    edits, row_no, candidate = min(scored, default=(max_edits + 1, None, None))
    return (row_no, candidate, edits) if edits <= max_edits else (None, None, None)


def match_roster_spelling(name, roster):
    """Return the best roster spelling and its positional match score, or `(name, None)` if skipped or unmatched."""
    if name is None or re.fullmatch("[A-Za-z ]*", name):
        return name, None
    scores = [
        len(
            [
                i
                for i in range(min(len(name), len(candidate)))
                if name[i] == candidate[i]
            ]
        )
        for candidate in roster
    ]
    return (
        (roster[scores.index(max(scores))], max(scores))
        if any(scores)
        else (name, None)
    )


def find_page(name, headings):
    """Find a player's page by trying candidate paths in order. `headings` maps each path to its page heading."""
    if len(words(name)) < 2:
        return None
    first_name, *surname = words(name)
    while surname and page_path(first_name, surname) not in headings:
        surname = surname[1:]
    suffix = 1
    while heading := words(headings.get(page_path(first_name, surname, suffix))):
        if heading[0] == first_name:
            return page_path(first_name, surname, suffix)
        surname, suffix = (
            (surname, suffix + 1)
            if heading[0][:2] == first_name[:2]
            else (surname[1:], 1)
        )
    return None


def find_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def spelling_clusters(player_teams):
    """Cluster name variants from `(player, team)` pairs, returning `(player, cluster_name, cluster_size)` tuples."""
    by_team = defaultdict(dict)
    for player, team in set(player_teams):
        if not {player, team} & {None, "", "NaN"}:
            by_team[team][player] = strip_accents(player).lower().strip(" ")
    edges = [
        (left, right)
        for normalized in by_team.values()
        for left, right in combinations(normalized, 2)
        if edit_distance(normalized[left], normalized[right], 1) <= 1
    ]
    players = {player for normalized in by_team.values() for player in normalized}
    return [
        (player, min(cluster), len(cluster))
        for player, cluster in find_components(players, edges).items()
    ]
