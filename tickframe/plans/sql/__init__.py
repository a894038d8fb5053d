"""DuckDB SQL reference implementations of the built-in queries, used to verify their results in tests.

The statements run on the input tables, favor clarity over speed, and require the connection time zone to be UTC.
`NAME.sql` implements the query of that name. Within a file, `$part` expands to `parts/part.sql` in parentheses, and
`$part(text)` also substitutes `text` for each `@`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the named query, with `$part` references expanded recursively."""

    def expand_part(match: re.Match) -> str:
        part = statement(f"parts/{match[1]}")
        return "(\n" + (part.replace("@", f"({match[2]})") if match[2] else part) + ")"

    return re.sub(
        r"\$([a-z_]+)(?:\(([^()]*)\))?",
        expand_part,
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8"),
    )
