"""Runnable queries and jobs over a folder of stored tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame. Jobs that write outputs (tables, text feeds, reports) put them in a
fresh folder under the session's checkpoint root and return what they wrote,
read back. Some queries have a DuckDB statement beside them (``<name>.sql``)
stating the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str | None:
    """The DuckDB statement for query ``name``, or None when it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def duckdb_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
