"""Parsing of numbers that use a decimal comma and spaces as thousands separators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, no-break space and narrow no-break space.
THOUSANDS_SEPARATORS = "\u0020\u00a0\u202f"

_DIGITS = f"[{THOUSANDS_SEPARATORS}]*+[0-9][0-9{THOUSANDS_SEPARATORS}]*+"
_NUMBER = rf"\A[{THOUSANDS_SEPARATORS}]*+[+-]?{_DIGITS}(?:[.,]{_DIGITS})?\z"


def is_number(text: Column) -> Column:
    """Return whether `parse_number` can parse the text. The result is never null."""
    return text.rlike(_NUMBER).eqNullSafe(True)


def parse_number(text: Column) -> Column:
    """Parse `1 234,5` as 1234.5. Return null for other formats, even those a cast accepts (`NaN`, `1e3`, `5.`)."""
    return normalise_number(text).try_cast("double")


def normalise_number(text: Column) -> Column:
    """Normalise a numeric string to use a decimal point and no thousands separators; null if it is invalid."""
    normalised = F.replace(text, F.lit(","), F.lit("."))
    for separator in THOUSANDS_SEPARATORS:
        normalised = F.replace(normalised, F.lit(separator))
    return F.when(text.rlike(_NUMBER), normalised)


def price_per_unit(value: Column, units: Column) -> Column:
    """Return the unit price, treating null or non-positive `units` as 1."""
    return value / F.when(units > 0, units).otherwise(1.0)
