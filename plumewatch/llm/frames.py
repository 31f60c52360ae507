"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.arrays import counts_to_offsets, run_start_mask
from plumewatch.sources.storage import materialize

SLICE_SIZE = 1 << 20
N_SALTS = 64
DOCUMENT_KEY_COLUMNS = ("rank", "variant")
_ROW_OVERHEAD_BYTES = 16
_MAX_RANK = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def document_key() -> dict[str, Column]:
    """Return key columns that identify and order documents even when ids are null or duplicated."""
    return {
        "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)),
        "variant": F.xxhash64("text"),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(key.alias(name) for name, key in document_key().items()),
        sanitize_text().alias("text"),
    )


def estimate_row_bytes() -> Column:
    """Estimate a document's size in bytes, including a fixed row overhead so that empty texts still count."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES


def estimate_corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def settle(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and let Spark clean up its shuffle files right afterwards."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, *partition_by)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, *partition_by)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, since executors may not have this package."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often `body` references it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about `target_size` text bytes or list elements each, to bound memory usage."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        run_start_mask(
            counts_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
        )
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to bounded slices of each batch, sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct_col)
    return docs.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in docs.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    join_keys: dict[str, Column],
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join `findings` and add the fields of `build_result(finding)`, where `finding` is the matched row or null."""
    finding_col = temp_column_name()
    key_cols = {field: temp_column_name() for field in join_keys}
    keyed = docs.withColumns({key_cols[field]: key for field, key in join_keys.items()})
    join_conditions = [
        F.col(key_cols[field]) == F.col(finding_col)[field] for field in join_keys
    ]
    joined = keyed.join(
        findings.select(F.struct("*").alias(finding_col)), join_conditions, "left"
    )
    return with_struct_fields(joined, build_result(F.col(finding_col))).drop(
        finding_col, *key_cols.values()
    )


def compute_salt(*cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(N_SALTS)).cast("int")


def collect_salt_mask() -> Column:
    """Aggregate a group's `salt` values into a bitmask named `salts`."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group once per salt its rows use, so that joining it back spreads hot keys across partitions."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(N_SALTS - 1)),
        lambda bit: F.getbit("salts", bit) == 1,
    )
    return groups.withColumn("salt", F.explode(used_salts)).drop("salts")


def join_group_totals(
    df: DataFrame,
    group_keys: list[str],
    salt_cols: Iterable[str],
    *aggregates: Column,
    keep: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Join each row to its group's aggregates, retaining only the groups returned by `keep`.

    Unlike a window function, this avoids skew from hot keys by using map-side aggregation and a salted join.
    """
    salted = df.withColumn("salt", compute_salt(*salt_cols))
    groups = keep(salted.groupBy(*group_keys).agg(collect_salt_mask(), *aggregates))
    return salted.join(explode_salts(groups), [*group_keys, "salt"]).drop("salt")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


@dataclass
class _PickledByValue:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
