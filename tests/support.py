"""Helpers shared by the tests."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from plumewatch.sources.catalog import SCHEMAS


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def sorted_rows(table):
    """Return the rows of an Arrow table or DataFrame as sorted tuples.

    Floating-point columns come last in the sort key so that rounding does not disturb the order.
    """
    table = table if isinstance(table, pa.Table) else table.toArrow()
    key_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def assert_same_rows(df, expected):
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert df.columns == expected.column_names
    actual_rows = sorted_rows(df)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def append_messages(topics, messages):
    """Append messages with preassigned offsets to file-backed topics in one write, read as a single micro-batch."""
    topics.send_as_numbered(messages, uuid.uuid4().hex)


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
