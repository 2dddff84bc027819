"""Reference SQL queries for validating job output on a single machine.

Each ``NAME.sql`` file is stored next to its job's code and uses DuckDB's dialect to query views
named after the input tables. A first line of ``-- uses: a, b`` includes those other statements
as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined as CTEs."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line, _, body = text.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return text
    dependencies = [
        dep.strip() for dep in first_line.removeprefix(_USES_PREFIX).split(",")
    ]
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
