"""Normalize player names and derive page paths from them."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII equivalents of letters with no canonical decomposition. Sharp s expands to two letters and is handled separately.
_ASCII_REPLACEMENTS = {
    "đ": "d",
    "ø": "o",
    "ł": "l",
    "ı": "i",
    "Đ": "D",
    "Ø": "O",
    "Ł": "L",
}
_LAST_DECOMPOSABLE = 0x2FA1D
# Hangul syllables decompose algorithmically into a leading consonant, a vowel and an optional trailing consonant.
_HANGUL = "[가-힣]"
_FIRST_SYLLABLE = 0xAC00
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TRAILS = range(0x11A7, 0x11C3)


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build the source and replacement strings for one-to-one character folding from the Unicode database."""
    replacements = dict(_ASCII_REPLACEMENTS)
    for character in filter(
        unicodedata.decomposition, map(chr, range(0x80, _LAST_DECOMPOSABLE + 1))
    ):
        base = unicodedata.normalize("NFD", character)[0]
        if base != character:
            replacements[character] = _ASCII_REPLACEMENTS.get(base, base)
    return "".join(replacements), "".join(replacements.values())


def _decompose_hangul(character: Column) -> Column:
    index = F.ascii(character) - _FIRST_SYLLABLE

    def get_jamo(code_points: range, offset: Column) -> Column:
        return F.substring(
            F.lit("".join(map(chr, code_points))),
            offset.cast("int") % len(code_points) + 1,
            1,
        )

    decomposed = F.concat_ws(
        "",
        get_jamo(_LEADS, index / (len(_VOWELS) * len(_TRAILS))),
        get_jamo(_VOWELS, index / len(_TRAILS)),
        F.when(index % len(_TRAILS) > 0, get_jamo(_TRAILS, index)),
    )
    return F.when(character.rlike(_HANGUL), decomposed).otherwise(character)


def fold(name: Column) -> Column:
    """Decompose a name and strip accents, so `Marić` becomes `Maric`. Preserves case, punctuation and script."""
    decomposed = F.when(
        name.rlike(_HANGUL),
        F.array_join(F.transform(F.split(name, ""), _decompose_hangul), ""),
    )
    unaccented = F.regexp_replace(
        F.translate(decomposed.otherwise(name), *_build_translation_table()),
        r"\p{M}+",
        "",
    )
    return F.when(F.octet_length(name) == F.length(name), name).otherwise(
        F.replace(unaccented, F.lit("ß"), F.lit("ss"))
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into accent-folded, lowercase tokens. The first is the given name; the rest form the surname."""
    return F.array_remove(F.split(F.lower(fold(name)), " "), "")


def player_path_prefix(tokens: Column, skip_count: Column | int = 0) -> Column:
    """Build a player's page path up to its numeric suffix, omitting the first `skip_count` surname tokens.

    The tokens of `Jan van Dael` give `/players/v/vandaja`. Returns null if there is no surname.
    """
    surname = F.array_join(F.slice(tokens, skip_count + 2, F.array_size(tokens)), "")
    initial = surname.substr(1, 1)
    slug_prefix = F.concat(surname.substr(1, 5), F.get(tokens, 0).substr(1, 2))
    return F.when(
        surname != "", F.concat(F.lit("/players/"), initial, F.lit("/"), slug_prefix)
    )


def first_page_path(tokens: Column) -> Column:
    """Build the page path assigned to the first player with this name."""
    return F.concat(player_path_prefix(tokens), F.lit("01.html"))
