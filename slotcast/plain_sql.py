"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They express the same logic as the Spark code as
simply as possible, with no regard for scale, and the tests compare the results.

A ``-- uses: a, b`` directive includes other files as CTEs; ``a = c`` includes file ``c`` under the
alias ``a``. The ``$blank`` placeholder expands to a string of all whitespace characters.
"""

import re
from pathlib import Path

from slotcast.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_WHITE_SPACE_SQL = (
    f"concat({', '.join(f'chr({ord(character)})' for character in WHITE_SPACE)})"
)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str, **overrides: str) -> str:
    """Load a SQL file and its dependencies as a single query over the source tables."""
    return expand_statement(_SQL_FILES[name].read_text(encoding="utf-8"), **overrides)


def expand_statement(text: str, **overrides: str) -> str:
    """Inline a query's dependencies as CTEs. ``overrides`` replace the files of the same name."""
    ctes = dict(overrides)
    _collect_dependencies(text, ctes)
    ctes["result"] = text
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result".replace(
        "$blank", _WHITE_SPACE_SQL
    )


def _collect_dependencies(text: str, ctes: dict[str, str]) -> None:
    for directive in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for dependency in directive.split(", "):
            name, _, file_stem = dependency.partition(" = ")
            if name not in ctes:
                body = _SQL_FILES[file_stem or name].read_text(encoding="utf-8")
                _collect_dependencies(body, ctes)
                ctes[name] = body
