"""Compute corpus-wide counts for the n-grams in each block of documents.

Exploding n-grams to rows, counting them and joining the counts back would shuffle about 60 bytes per n-gram and
skew tasks on frequent ones. Instead, documents are hash-partitioned into blocks of a few megabytes. Each block counts
its fingerprints locally and sends each key range, delta-encoded, to the group that aggregates it. Totals are returned
in the same order, so they need no keys, and are cogrouped with the block. This shuffles about 4 bytes per n-gram.

No group receives messages from more than `MAX_FAN_OUT` others. A larger corpus is aggregated in several hops, as in
a tree aggregation, so each group stays the size of a block regardless of corpus size or n-gram frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumewatch.llm.arrays import (
    argsort_hashes,
    counts_to_offsets,
    row_sums,
    run_start_mask,
)
from plumewatch.llm.frames import estimate_row_bytes
from plumewatch.session import get_task_count

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 16
MAX_FAN_OUT = 2048
MAX_COPIES = 1 << 16

_ROUTING_FIELDS = [
    ("node", pa.int32()),
    ("kind", pa.int32()),
    ("sender", pa.int32()),
    ("length", pa.int32()),
]
_REQUEST_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("gaps", pa.binary()), ("counts", pa.binary())]
)
_REPLY_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("counts", pa.binary()),
        ("total", pa.int64()),
        ("distinct", pa.int64()),
    ]
)


class KeyCounts(NamedTuple):
    """Corpus counts for a block: key `i` occurs `counts[ids[i]]` times among `total` keys (`distinct` unique)."""

    ids: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def per_key(self) -> np.ndarray:
        return self.counts[self.ids]


class DocumentBlock(Protocol):
    """A block of documents. `keys` holds one array of 64-bit hashes for each kind of n-gram.

    `counted` holds each key's weight, or is None if all weights are 1. A key with weight 0 is looked up, not counted.
    """

    keys: Sequence[np.ndarray]
    counted: Sequence[np.ndarray] | None

    def results(self, *counts: KeyCounts) -> pa.Table: ...


@dataclass(frozen=True)
class ShuffleLayout:
    """Routing for `fan_out ** hops` groups. Each hop replaces one digit of the group id with that digit of the key."""

    fan_out: int
    hops: int
    tasks: int

    @classmethod
    def for_size(cls, spark: SparkSession, n_bytes: int) -> ShuffleLayout:
        n_tasks = get_task_count(spark)
        n_blocks = max(2, n_tasks, math.ceil(n_bytes / BLOCK_BYTES))
        n_hops = math.ceil(math.log(n_blocks, MAX_FAN_OUT))
        return cls(
            math.ceil(n_blocks ** (1 / n_hops)),
            n_hops,
            max(n_tasks, n_blocks // BLOCKS_PER_TASK),
        )

    def fingerprint_bits(self, extra_bits: int) -> int:
        """Return the number of bits needed to address every byte of the corpus plus `extra_bits`, capped at 64."""
        return min(
            64, (self.fan_out**self.hops * BLOCK_BYTES).bit_length() + extra_bits
        )

    def requests(
        self,
        hop: int,
        node: int,
        kind: int,
        bits: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        stride = self.fan_out ** (self.hops - 1 - hop)
        first_prefix = node // stride // self.fan_out * self.fan_out
        prefixes = range(first_prefix, first_prefix + self.fan_out)
        lower_bounds = np.array(
            [(prefix << bits) // self.fan_out ** (hop + 1) for prefix in prefixes],
            np.uint64,
        )
        index_ranges = pairwise(
            [*np.searchsorted(keys, lower_bounds).tolist(), len(keys)]
        )
        rows = []
        for prefix, (start, end) in zip(prefixes, index_ranges):
            deltas = _compress_uint64(np.diff(keys[start:end], prepend=np.uint64(0)))
            rows.append(
                (
                    prefix * stride + node % stride,
                    kind,
                    node,
                    end - start,
                    deltas,
                    _compress_uint64(counts[start:end]),
                )
            )
        return _table(rows, _REQUEST_SCHEMA)


def plan_shuffle_layout(rows: DataFrame) -> tuple[DataFrame, ShuffleLayout]:
    """Return `rows` with a `copies` count and an `identity` partitioning hash, along with their shuffle layout.

    Requires a `text` column. Duplicate rows hash to the same block. If one set of duplicates would exceed the block
    size, duplicates are first combined map-side into rows that each represent at most `MAX_COPIES` copies.
    """
    group_sizes = rows.groupBy(F.xxhash64(*rows.columns)).agg(
        F.sum(estimate_row_bytes()).alias("size"), F.count("*").alias("n")
    )
    n_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "ifnull(sum(size), 0)", "ifnull(max(if(n > 1, size, 0)), 0)"
    ).first()
    layout = ShuffleLayout.for_size(rows.sparkSession, n_bytes)
    columns = rows.columns
    if max_duplicate_bytes <= BLOCK_BYTES:
        return (
            rows.withColumns({"copies": F.lit(1), "identity": F.xxhash64(*columns)}),
            layout,
        )
    chunks = (
        rows.groupBy(*columns)
        .count()
        .selectExpr("*", f"explode(sequence(0L, count - 1, {MAX_COPIES}L)) AS before")
    )
    copies = F.expr(f"int(least(count - before, {MAX_COPIES}))").alias("copies")
    return (
        chunks.select(
            *columns, copies, F.xxhash64(*columns, "before").alias("identity")
        ),
        layout,
    )


def with_corpus_counts(
    rows: DataFrame,
    identity: Column,
    layout: ShuffleLayout,
    bits: Sequence[int],
    read_block: Callable[[pa.Table], DocumentBlock],
    schema: str,
) -> DataFrame:
    """Count keys across `rows` and return every block's results. Keys of kind `k` use their top `bits[k]` bits.

    Blocks are assigned by the `identity` hash and keys are sent sorted, so retried tasks produce the same messages.
    """

    def group_by_node(df: DataFrame, *extra_columns: str) -> GroupedData:
        return df.repartitionById(layout.tasks, "node").groupBy("node", *extra_columns)

    def build_requests(table: pa.Table) -> pa.Table:
        block, requests = read_block(table), []
        for kind, width in enumerate(bits):
            fingerprints = block.keys[kind] >> 64 - width
            if block.counted is None:
                keys, counts = np.unique(fingerprints, return_counts=True)
            else:
                grouping = _KeyGrouping(fingerprints)
                keys = grouping.keys
                counts = grouping.sums(block.counted[kind])
            requests.append(
                layout.requests(0, table["node"][0].as_py(), kind, width, keys, counts)
            )
        return pa.concat_tables(requests)

    def make_forwarder(hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward_requests(table: pa.Table) -> pa.Table:
            grouping = _group_requested_keys(table)
            node = table["node"][0].as_py()
            kind = table["kind"][0].as_py()
            return layout.requests(
                hop,
                node,
                kind,
                bits[kind],
                grouping.keys,
                grouping.sums(_unpack_counts(table)),
            )

        return forward_requests

    def finalize_block(table: pa.Table, replies: pa.Table) -> pa.Table:
        block, counts = read_block(table), []
        for kind, width in enumerate(bits):
            ids = _KeyGrouping(block.keys[kind] >> 64 - width).ids()
            counts.append(
                KeyCounts(
                    ids,
                    *_merge_replies(replies.filter(replies["kind"].to_numpy() == kind)),
                )
            )
        return block.results(*counts)

    blocks = group_by_node(
        rows.withColumn(
            "node", F.pmod(identity, F.lit(layout.fan_out**layout.hops)).cast("int")
        )
    )
    hop_requests = [
        group_by_node(
            blocks.applyInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA)),
            "kind",
        )
    ]
    for hop in range(1, layout.hops):
        hop_requests.append(
            group_by_node(
                hop_requests[-1].applyInArrow(
                    make_forwarder(hop), from_arrow_schema(_REQUEST_SCHEMA)
                ),
                "kind",
            )
        )
    hop_replies = hop_requests.pop().applyInArrow(
        _aggregate_requests, from_arrow_schema(_REPLY_SCHEMA)
    )
    while hop_requests:
        hop_replies = (
            hop_requests.pop()
            .cogroup(group_by_node(hop_replies, "kind"))
            .applyInArrow(_route_replies, from_arrow_schema(_REPLY_SCHEMA))
        )
    return blocks.cogroup(group_by_node(hop_replies)).applyInArrow(
        finalize_block, schema
    )


class _KeyGrouping:
    """Sort-based grouping of keys. `keys` holds the distinct keys in ascending order."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = argsort_hashes(keys)
        self._sorted = keys[self._order]
        self._is_new = run_start_mask(self._sorted)

    @property
    def keys(self) -> np.ndarray:
        return self._sorted[self._is_new]

    def ids(self) -> np.ndarray:
        """Return each input key's index into the distinct keys."""
        ids = np.empty(len(self._order), np.int64)
        ids[self._order] = np.cumsum(self._is_new) - 1
        return ids

    def sums(self, counts: np.ndarray) -> np.ndarray:
        return row_sums(
            counts[self._order], np.flatnonzero(np.append(self._is_new, True))
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    grouping = _group_requested_keys(requests)
    counts = grouping.sums(_unpack_counts(requests))
    return _build_replies(
        requests,
        KeyCounts(grouping.ids(), counts, counts.sum(), np.count_nonzero(counts)),
    )


def _route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_replies(
        requests,
        KeyCounts(_group_requested_keys(requests).ids(), *_merge_replies(replies)),
    )


def _build_replies(requests: pa.Table, key_counts: KeyCounts) -> pa.Table:
    chunks = np.split(
        key_counts.per_key(), counts_to_offsets(requests["length"].to_numpy())[1:-1]
    )
    rows = [
        (
            sender,
            kind,
            node,
            len(chunk),
            _compress_uint64(chunk),
            key_counts.total,
            key_counts.distinct,
        )
        for (node, kind, sender), chunk in zip(
            _iter_rows(requests, "node", "kind", "sender"), chunks
        )
    ]
    return _table(rows, _REPLY_SCHEMA)


def _group_requested_keys(requests: pa.Table) -> _KeyGrouping:
    return _KeyGrouping(
        np.concatenate(
            [
                np.cumsum(_decompress_uint64(*row))
                for row in _iter_rows(requests, "gaps", "length")
            ]
        )
    )


def _merge_replies(replies: pa.Table) -> tuple[np.ndarray, int, int]:
    total, distinct = (
        int(replies[name].to_numpy().sum()) for name in ("total", "distinct")
    )
    return _unpack_counts(replies.sort_by("sender")), total, distinct


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_decompress_uint64(*row) for row in _iter_rows(messages, "counts", "length")]
    ).view(np.int64)


def _compress_uint64(values: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes and compress them with zstd, so leading zeros take almost no space."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_uint64(packed: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * length, "zstd"), np.uint8).reshape(
        8, length
    )
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64)


def _iter_rows(table: pa.Table, *names: str) -> zip:
    return zip(*(table[name].to_pylist() for name in names))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([list(column) for column in zip(*rows)], schema)
