"""URL parsing. A null URL, or one without `://`, has an empty host and an empty path."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.llm.frames import to_valid_text

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(to_valid_text(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return F.regexp_extract(to_valid_text(url), _HOST_AND_PATH, 2)


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
