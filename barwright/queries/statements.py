"""Independently written DuckDB reference SQL for testing query results."""

import re
from importlib.resources import files
from textwrap import indent

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def statement(name: str) -> str:
    """Load `sql/<name>.sql` and expand its includes."""
    return expand_includes(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    )


def expand_includes(sql: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{indent(statement(match[1]), '    ')}\n)", sql
    )


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates, searches and ML models do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()
