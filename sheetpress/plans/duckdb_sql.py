"""Load the DuckDB reference SQL for a query."""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a SELECT statement so it can reference the shared CTEs, such as ``answers``, ``valid`` and ``standing``."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql}\n)"


def load_duckdb_sql(query: Callable) -> str | None:
    """Load the ``.sql`` file named after a query function from its module's directory, or return None if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
