"""Reference queries in plain DuckDB SQL, used by the tests to verify job results.

Each statement is a `.sql` file next to the code it describes, written for clarity rather than speed.
In a file, `{name}` expands to the statement in `name.sql` as a subquery, and `{macro(arguments)}` expands
to one of the macros below.
"""

import re
from pathlib import Path

from statloom.functions.dates import MONTH_NAMES

_PLAIN_NUMBER = r"replace(regexp_replace($1, '[ \x{A0}\x{202F}]', '', 'g'), ',', '.')"
_NUMBER_TEXT = (
    rf"nullif(regexp_extract({_PLAIN_NUMBER}, '^[+-]?[0-9]+(\.[0-9]+)?$'), '')"
)
_YEAR = "TRY_CAST(regexp_extract($1, '^(19|20)[0-9][0-9]$') AS INTEGER)"
_MONTHS = str(list(MONTH_NAMES))

_MACROS = {
    "number": f"TRY_CAST({_NUMBER_TEXT} AS DOUBLE)",
    "decimal": f"TRY_CAST({_NUMBER_TEXT} AS DECIMAL(38, 15))",
    "date": r"CAST(try_strptime(regexp_extract($1, '^\d\d\.\d\d\.(19|20)\d\d$'), '%d.%m.%Y') AS DATE)",
    "year": _YEAR,
    "month_no": f"list_position({_MONTHS}, $1)",
    "month": f"make_date({_YEAR}, list_position({_MONTHS}, $2), 1)",
    "trim": r"regexp_replace($1, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')",
    "is_rollup": "($1 LIKE '%ФЕДЕРАЦИЯ' OR $1 LIKE '%ОКРУГ')",
    "utc_date": "CAST(make_timestamp(epoch_us($1)) AS DATE)",
}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?:\((.*?)\))?\}")


def load_statement(name: str) -> str:
    """Load the statement in `name.sql` and expand its placeholders."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8").strip())


def expand_placeholders(sql: str) -> str:
    """Expand the subquery and macro placeholders in a statement."""
    return _PLACEHOLDER.sub(_resolve_placeholder, sql)


def _resolve_placeholder(placeholder: re.Match) -> str:
    name, arguments = placeholder.groups()
    if arguments is None:
        return f"(\n{load_statement(name)}\n)"
    return re.sub(
        r"\$([12])",
        lambda match: arguments.split(", ")[int(match[1]) - 1],
        _MACROS[name],
    )
