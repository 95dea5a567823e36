"""Load and render the reference SQL statements for the jobs.

A ``.sql`` file named after a job and stored next to its code defines the expected result in DuckDB
SQL, written for clarity rather than scale. The tests compare each job's output with its statement.
A statement includes another as a subquery with ``{{name}}``, or with ``{{name argument}}`` to
substitute the included statement's ``{0}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)((?: \w+)*)\}\}")


def render_statement(name: str, *arguments: str) -> str:
    """Return the SQL of the named statement with placeholders and includes expanded."""
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    for index, argument in enumerate(arguments):
        sql = sql.replace(f"{{{index}}}", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1], *match[2].split())})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Estimates and most models have no reference SQL."""
    return name in _find_statement_files()


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
