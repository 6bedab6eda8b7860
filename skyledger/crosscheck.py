"""DuckDB reference SQL for cross-checking the snapshot queries on small datasets.

The statements favour readability over speed and share no code with the Spark jobs. They
expect each snapshot table to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def has_sql(query: Callable) -> bool:
    return _sql_file(query).is_file()


def read_query_sql(query: Callable) -> str:
    """Read the reference SQL from the ``sql`` folder next to the query's module and add the shared CTEs."""
    return with_shared_ctes(_sql_file(query).read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs for parsed rows, records and readings to a statement."""
    shared_ctes = (resources.files("skyledger.feeds") / "sql" / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def _sql_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{query.__name__}.sql"
