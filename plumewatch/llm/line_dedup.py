"""Line-level deduplication: drop lines shared by many documents, using an index that supports inserts and deletes.

A reference-count table stores the document count for each line key. Sharded cuckoo filters hold the keys whose count
has reached the threshold. Cleaning probes the filters first, so only a few candidate lines are joined with the exact
counts. Cuckoo filters support deletion: deleting documents decrements the counts and removes keys that fall below the
threshold, so the index behaves as if those documents had never been inserted.

Counts are stored as append-only signed deltas. An update scans earlier deltas for the affected keys but never
rewrites them; only `save` compacts them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.cuckoo import CuckooFilter
from plumewatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    N_SALTS,
    document_key,
    join_group_totals,
    select_keyed_texts,
    let,
    compute_salt,
    settle,
    broadcast_by_value,
    estimate_corpus_bytes,
    iter_text_slices,
    sanitize_text,
    join_findings,
)

TEXT_BYTES_PER_SHARD = 256 << 20
MAX_BROADCAST_BYTES = 32 << 20
_LINE_KEY_COLUMNS = ["high", "low"]
_LINES_SCHEMA = (
    "rank long, variant long, line long, is_first boolean, high long, low long"
)
_TABLE_SCHEMAS = {
    "members": "rank long, variant long, copies long",
    "references": "high long, low long, n_docs long",
    "common": "high long, low long",
    "filters": "shard long, filter binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index. Updates return a new index and read only the inserted or deleted texts.

    Lines are split on line feeds. A line's key is its 128-bit hash after trimming ASCII whitespace and lowercasing
    A-Z; blank lines have no key. Every row counts as a document, including duplicates.

    `members` stores deltas to each document's copy count, `references` stores deltas to each key's document count,
    and `common` stores the keys currently in the filters.
    """

    min_docs: int
    n_shards: int
    members: DataFrame
    references: DataFrame
    common: DataFrame
    filters: DataFrame

    @property
    def counts(self) -> DataFrame:
        """The document count (`n_docs`) for each line key in the indexed documents."""
        return _sum_deltas(self.references)

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, n_shards: int = 64
    ) -> LineIndex:
        """Create an empty index. Allow one shard per `TEXT_BYTES_PER_SHARD` of expected corpus size."""
        if min_docs < 1 or n_shards < 1:
            raise ValueError("min_docs and n_shards must be at least 1")
        return cls(
            min_docs,
            n_shards,
            *(
                spark.createDataFrame([], schema).limit(0)
                for schema in _TABLE_SCHEMAS.values()
            ),
        )

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 10) -> LineIndex:
        n_shards = max(1, math.ceil(estimate_corpus_bytes(docs) / TEXT_BYTES_PER_SHARD))
        return cls.empty(docs.sparkSession, min_docs, n_shards).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        tables = (
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(*spark.read.parquet(f"{folder}/settings").first(), *tables)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Settings are written last so that a partial write cannot be loaded."""
        compacted = replace(
            self, members=_sum_deltas(self.members), references=self.counts
        )
        for name in _TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(f"{folder}/{name}")
        settings = F.lit(self.min_docs).alias("min_docs"), F.lit(self.n_shards).alias(
            "n_shards"
        )
        self.common.sparkSession.range(1, numPartitions=1).select(
            *settings
        ).write.parquet(f"{folder}/settings")

    def insert(self, docs: DataFrame) -> LineIndex:
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove previously inserted rows. Raises ValueError if an (ID, text) pair is not in the index."""
        return self._changed(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add `n_lines`, `n_dropped` and `kept_text`, which omits lines found in at least `min_docs` indexed documents.

        A null or empty text counts as one empty line. IDs may be null or duplicated, and rows need not be in the index.
        """
        return join_findings(
            docs,
            self._common_lines(docs),
            document_key(),
            lambda matches: _remove_lines(matches["lines"]),
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Like `clean`, but overwrite `text` with the cleaned text and add no columns. Null texts stay null."""

        def replace_text(matches: Column) -> Column:
            cleaned_text = F.when(matches.isNull(), F.col("text")).otherwise(
                _remove_lines(matches["lines"])["kept_text"]
            )
            return F.struct(cleaned_text.alias("text"))

        return join_findings(
            docs, self._common_lines(docs), document_key(), replace_text
        )

    def _common_lines(self, docs: DataFrame) -> DataFrame:
        candidates_df = settle(self._suspects(_extract_line_hashes(docs)))
        confirmed_df = join_group_totals(
            candidates_df,
            _LINE_KEY_COLUMNS,
            DOCUMENT_KEY_COLUMNS,
            keep=lambda keys: keys.join(self.common, _LINE_KEY_COLUMNS, "left_semi"),
        )
        return confirmed_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("line").alias("lines")
        )

    def _changed(self, docs: DataFrame, delta: int) -> LineIndex:
        member_deltas_df = settle(
            _sum_deltas(
                select_keyed_texts(docs).select(
                    *DOCUMENT_KEY_COLUMNS, F.lit(delta).alias("copies")
                )
            )
        )
        if (
            delta < 0
            and not _with_previous_total(member_deltas_df, self.members)
            .filter("before + copies < 0")
            .isEmpty()
        ):
            raise ValueError("cannot delete a document that is not in the index")

        reference_deltas_df = settle(
            _sum_deltas(
                _extract_line_hashes(docs)
                .filter("is_first")
                .select(*_LINE_KEY_COLUMNS, F.lit(delta).alias("n_docs"))
            )
        )
        was_common = F.col("before") >= self.min_docs
        is_common = F.col("before") + F.col("n_docs") >= self.min_docs
        changed_keys_df = (
            _with_previous_total(reference_deltas_df, self.references)
            .filter(was_common != is_common)
            .select(*_LINE_KEY_COLUMNS, is_common.alias("now"))
        )
        keys_df = self.common.withColumn("was", F.lit(True)).join(
            changed_keys_df, _LINE_KEY_COLUMNS, "full"
        )
        keys_df = settle(keys_df.fillna({"was": False, "now": True}))
        cogrouped_shards = self.filters.groupBy("shard").cogroup(
            keys_df.select(self._shard(), "low", "was", "now").groupBy("shard")
        )
        return replace(
            self,
            members=self.members.union(member_deltas_df),
            references=self.references.union(reference_deltas_df),
            common=keys_df.filter("now").select(*_LINE_KEY_COLUMNS),
            filters=settle(
                cogrouped_shards.applyInArrow(
                    _update_shard_filter, _TABLE_SCHEMAS["filters"]
                )
            ),
        )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return candidate lines that match the filters. Broadcast small filters; otherwise shuffle lines by shard."""
        if (
            self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        ) <= MAX_BROADCAST_BYTES:
            filters = {
                shard: CuckooFilter.from_bytes(filter_bytes)
                for shard, filter_bytes in self.filters.collect()
            }
            broadcast_filters = broadcast_by_value(lines.sparkSession, filters)
            n_shards = self.n_shards
            return lines.mapInArrow(
                lambda batches: _probe_all_shards(
                    batches, broadcast_filters.value, n_shards
                ),
                _LINES_SCHEMA,
            )
        grouped_lines = lines.select(
            "*", self._shard(), compute_salt(*DOCUMENT_KEY_COLUMNS).alias("salt")
        ).groupBy("shard", "salt")
        salted_filters_df = self.filters.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
        )
        return grouped_lines.cogroup(
            salted_filters_df.groupBy("shard", "salt")
        ).applyInArrow(_probe_shard, _LINES_SCHEMA)

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.n_shards)).alias("shard")


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum the last column grouped by all other columns, dropping keys whose total is 0."""
    *key_cols, value_col = deltas_df.columns
    return (
        deltas_df.groupBy(*key_cols)
        .agg(F.sum(value_col).alias(value_col))
        .filter(F.col(value_col) != 0)
    )


def _with_previous_total(
    deltas_df: DataFrame, previous_deltas_df: DataFrame
) -> DataFrame:
    """Add a `before` column with the sum of the previous deltas for each row's key."""
    *key_cols, value_col = deltas_df.columns
    totals_df = _sum_deltas(
        previous_deltas_df.join(deltas_df, key_cols, "left_semi")
    ).withColumnRenamed(value_col, "before")
    return deltas_df.join(totals_df, key_cols, "left").fillna({"before": 0})


def _extract_line_hashes(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).mapInArrow(_hash_lines, _LINES_SCHEMA)


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        positions, digests = [], []
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            first_line_by_digest: dict[bytes, int] = {}
            for line_number, line in enumerate(text.lower().split(b"\n")):
                if stripped_line := line.strip():
                    digests.append(xxhash.xxh3_128_digest(stripped_line))
                    positions.append(
                        (
                            row,
                            line_number,
                            first_line_by_digest.setdefault(digests[-1], line_number),
                        )
                    )
        rows, line_numbers, first_occurrences = (
            np.array(positions, np.int64).reshape(-1, 3).T
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        doc_keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY_COLUMNS}
        yield pa.record_batch(
            {
                **doc_keys,
                "line": line_numbers,
                "is_first": line_numbers == first_occurrences,
                "high": high,
                "low": low,
            }
        )


def _update_shard_filter(stored: pa.Table, keys: pa.Table) -> pa.Table:
    """Insert or delete keys that crossed the threshold. If the shard's filter is full, rebuild it with more capacity."""
    low, was_common, is_common = (
        keys[name].to_numpy() for name in ("low", "was", "now")
    )
    if not is_common.any():
        return stored.slice(0, 0)
    cuckoo = (
        CuckooFilter.from_bytes(stored["filter"][0].as_py()) if len(stored) else None
    )
    if cuckoo:
        cuckoo.delete(low[was_common & ~is_common])
    if (
        not cuckoo
        or is_common.sum() > cuckoo.table.size
        or not cuckoo.insert(low[is_common & ~was_common])
    ):
        cuckoo = CuckooFilter.holding(low[is_common])
    return pa.table({"shard": keys["shard"][:1], "filter": [cuckoo.to_bytes()]})


def _probe_all_shards(
    batches: Iterable[pa.RecordBatch], filters: dict[int, CuckooFilter], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for lines in batches:
        shards = lines["high"].to_numpy() % n_shards
        low = lines["low"].to_numpy()
        order = np.argsort(shards)
        unique_shards, starts = np.unique(shards[order], return_index=True)
        is_candidate = np.zeros(len(lines), bool)
        for shard, row_indices in zip(
            unique_shards.tolist(), np.split(order, starts[1:])
        ):
            if shard in filters:
                is_candidate[row_indices] = filters[shard].contains(low[row_indices])
        yield lines.filter(is_candidate)


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.drop_columns(["shard", "salt"])
    if not len(stored):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilter.from_bytes(stored["filter"][0].as_py()).contains(
            lines["low"].to_numpy()
        )
    )


def _remove_lines(line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        dropped_indices = F.coalesce(line_numbers.cast("array<int>"), F.array())
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
            F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n").alias(
                "kept_text"
            ),
        )

    return let(F.split(sanitize_text(), "\n"), rebuild_text)
