"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
lake under ``root`` (a temporary directory by default) and return the output read back from it.

Queries that can be expressed in SQL have a DuckDB SQL file of the same name alongside them. It is
an independent reference implementation, and the tests compare the two results.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return any(_SQL_DIR.rglob(f"{name}.sql"))


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``$other`` with ``other.sql`` as a subquery."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{load_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
