"""Accessors for the array columns of SDMX series records and code list entries.

A record has `series_key` (region, type, then optionally goods) and `attrs` (unit, month name, then
optionally a note). Positions are 1-based, and a missing entry returns null rather than raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.text import trim_whitespace

REGION, TYPE, GOODS = 1, 2, 3
UNIT, PERIOD = 1, 2


def key_code(position: int) -> Column:
    """Return the code of the series key entry at `position`."""
    return F.expr(f"get(series_key, {position - 1}).code")


def key_concept(position: int) -> Column:
    """Return the concept of the series key entry at `position`."""
    return F.expr(f"get(series_key, {position - 1}).concept")


def attribute_text(position: int) -> Column:
    """Return the text of the attribute at `position`."""
    return F.expr(f"get(attrs, {position - 1}).attr_text")


def series_codes() -> list[Column]:
    """Return the codes that identify a series within its dataset. A missing goods code becomes an empty string."""
    return [
        key_code(REGION).alias("region_code"),
        key_code(TYPE).alias("type_code"),
        F.coalesce(key_code(GOODS), F.lit("")).alias("goods_code"),
    ]


def has_valid_key() -> Column:
    """Return whether the record has both a region code and a type code."""
    return key_code(REGION).isNotNull() & key_code(TYPE).isNotNull()


def first_with_concept(array_col: str, *concepts: str) -> Column:
    """Return the first entry, at any position, whose concept is one of `concepts`."""
    positions = [
        F.array_position(f"{array_col}.concept", concept) for concept in concepts
    ]
    first_position = (
        F.least(*map(F.nullifzero, positions)) if len(positions) > 1 else positions[0]
    )
    return F.get(array_col, first_position.cast("int") - 1)


def code_label(descriptions: Column) -> Column:
    """Return a code's first description, trimmed, as its label; null if it has none."""
    return trim_whitespace(F.get(descriptions, 0))
