"""Text cleaning helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace. No-break spaces are preserved."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def content_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the full text, so documents can be compared without shuffling their contents."""
    return F.unhex(F.sha2(text, 256))
