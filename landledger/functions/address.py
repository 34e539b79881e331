"""Address text: assembling raw strings, splitting directions and rule-based normalisation.

Normalisation turns free text into four matching components: house number,
direction, street name and street type. It is written as array expressions
over the token list, so it runs inside whole-stage code generation with no
Python in the loop. Absent parts are ``''``, never null, because matching
treats an empty direction as a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street-type spellings and their short form.
STREET_TYPES = {
    "ST": "ST", "STREET": "ST",
    "AVE": "AVE", "AVENUE": "AVE", "AV": "AVE",
    "BOULEVARD": "BLVD", "BLVD": "BLVD",
    "ROAD": "RD", "RD": "RD",
    "DRIVE": "DR", "DR": "DR",
    "COURT": "CT", "CT": "CT",
    "PLACE": "PL", "PL": "PL",
    "LANE": "LN", "LN": "LN",
    "PARKWAY": "PKWY", "PKWY": "PKWY",
    "TERRACE": "TER", "TER": "TER",
    "WAY": "WAY",
    "CIRCLE": "CIR", "CIR": "CIR",
}

# Spelled-out compass words and their one-letter form.
COMPASS_WORDS = {"NORTH": "N", "SOUTH": "S", "EAST": "E", "WEST": "W"}

# One-letter directions that can lead a street name.
DIRECTION_LETTERS = ["N", "S", "E", "W"]


def _map_literal(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def space_joined(*cols: Column) -> Column:
    """Join parts with single spaces, nulls read as '' (so doubled spaces can remain)."""
    return F.concat_ws(" ", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def joined_street(pre: Column, name: Column, post: Column, sep: str = "") -> Column:
    """Pre-directional, name and post-directional joined by ``sep``, nulls skipped."""
    return F.concat_ws(sep, pre, name, post)


def split_direction(name: Column) -> tuple[Column, Column]:
    """Split a leading one-letter direction followed by a space from a street name.

    ``E JEFFERSON`` gives (``E``, ``JEFFERSON``); a lone ``E`` or ``NE OAK`` is
    left whole; null gives two empty strings.
    """
    text = F.coalesce(name, F.lit(""))
    direction = F.regexp_extract(text, r"^([NSEW]) ", 1)
    rest = F.when(direction != "", F.regexp_replace(text, r"^[NSEW] ", "")).otherwise(text)
    return direction, rest


def _bounds(types: Column):
    def step(t: Column) -> Column:
        n = F.size(t)
        has_number = F.regexp_like(F.get(t, 0), F.lit("^[0-9]"))
        lo = F.when(has_number, F.lit(2)).otherwise(F.lit(1))
        short_type = F.try_element_at(types, F.element_at(t, n))
        typed = ((n - lo + 1) > 1) & short_type.isNotNull()
        return F.struct(t.alias("t"), has_number.alias("has_number"), lo.alias("lo"),
                        F.when(typed, n - 1).otherwise(n).alias("hi"),
                        F.when(typed, short_type).otherwise(F.lit("")).alias("street_type"))
    return step


def _components(compass: Column):
    def step(s: Column) -> Column:
        t, lo, hi = s["t"], s["lo"], s["hi"]
        first = F.get(t, lo - 1)
        letter = F.coalesce(F.try_element_at(compass, first), first)
        directed = ((hi - lo + 1) > 1) & letter.isin(DIRECTION_LETTERS)
        name_from = F.when(directed, lo + 1).otherwise(lo)
        name = F.array_join(F.slice(t, name_from, F.greatest(hi - name_from + 1, F.lit(0))), " ")
        return F.struct(F.when(s["has_number"], F.get(t, 0)).otherwise(F.lit("")).alias("house_number"),
                        F.when(directed, letter).otherwise(F.lit("")).alias("direction"),
                        name.alias("street_name"), s["street_type"].alias("street_type"))
    return step


def normalize(raw: Column) -> Column:
    """Parse raw address text into ``struct(house_number, direction, street_name, street_type)``.

    Upper-case; every character that is not a letter (any script) or digit
    becomes a space; collapse and trim. A first token starting with a digit is
    the house number. If more than one token remains and the last is a street
    type, it becomes the type in short form. If more than one token still
    remains and the first is a compass word, it is shortened to its letter.
    Then a leading N, S, E or W followed by more tokens is the direction. The
    rest, single-spaced, is the street name. A blank input gives null.

    The cleaned text and its tokens are bound once as lambda variables of
    ``transform`` over a one-element array, so each is computed once per row
    and the steps only move two indices over the token array.
    """
    cleaned = F.btrim(F.regexp_replace(F.regexp_replace(F.upper(F.coalesce(raw, F.lit(""))),
                                                        r"[^\p{L}\p{Nd}]", " "), " +", " "), F.lit(" "))
    types, compass = _map_literal(STREET_TYPES), _map_literal(COMPASS_WORDS)
    bounded = F.transform(F.array(cleaned), lambda c: F.when(c != "", _bounds(types)(F.split(c, " "))))
    parsed = F.transform(bounded, lambda s: F.when(s.isNotNull(), _components(compass)(s)))
    return F.get(parsed, 0)


def lookup_component(col: Column) -> Column:
    """A geocoding lookup component: upper-cased, spaces collapsed, trimmed; null is ''."""
    return F.btrim(F.regexp_replace(F.upper(F.coalesce(col, F.lit(""))), r"\s+", " "), F.lit(" "))
