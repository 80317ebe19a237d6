"""Date and month parsing, and calendar arithmetic.

Only the years 1900-2099 are valid. This rejects typos such as the year 0224 and bounds the size of
every series: after deduplication by date, a series has at most 73,049 days or 2,400 months, regardless
of the input row count. Per-series windows, arrays and broadcasts rely on this bound.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bound for valid dates.
MAX_DATE = date(2100, 1, 1)

# Month names as they appear in the period attribute, January to December.
MONTH_NAMES = (
    "январь",
    "февраль",
    "март",
    "апрель",
    "май",
    "июнь",
    "июль",
    "август",
    "сентябрь",
    "октябрь",
    "ноябрь",
    "декабрь",
)

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

_YEAR = "(?:19|20)[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a strict `dd.MM.yyyy` date. Return null for other formats and invalid dates."""
    iso = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(
        text.rlike(rf"\A[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}\z"), iso.try_cast("date")
    )


def is_year(text: Column) -> Column:
    """Return whether the text is a valid year of exactly four digits."""
    return text.rlike(rf"\A{_YEAR}\z")


def parse_year(text: Column) -> Column:
    """Parse a year, returning null if it is invalid."""
    return F.when(is_year(text), text.try_cast("int"))


def month_number(name: Column) -> Column:
    """Return the month number (1-12) for an exact month name, otherwise null."""
    map_entries = ", ".join(
        f"'{month}', {number}" for number, month in enumerate(MONTH_NAMES, 1)
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), name)


def parse_month(year_text: Column, month_name: Column) -> Column:
    """Return the first day of the month for a year and month name, or null if either is invalid."""
    return F.make_date(parse_year(year_text), month_number(month_name), F.lit(1))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two indices gives the months between them."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))


def month_sequence(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month from the month of `start_date` to that of `end_date`, inclusive."""
    return F.sequence(
        F.trunc(start_date, "month"),
        F.trunc(end_date, "month"),
        F.expr("interval 1 month"),
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
