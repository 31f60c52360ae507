"""Predefined queries over a directory of stored tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write topics or tables use a new directory under `spark.checkpoint.dir`.
"""

from importlib.resources import files


def get_equivalent_sql(query_name: str) -> str:
    """Return DuckDB SQL equivalent to the named query. It expects views named after the tables."""
    return with_common_ctes(_read_sql(query_name))


def with_common_ctes(statement: str) -> str:
    """Wrap a DuckDB statement with the shared CTEs for valid readings, lines and messages."""
    return f"{_read_sql('common_terms')}SELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
