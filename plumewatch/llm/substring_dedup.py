"""Remove long repeated word sequences by compacting their De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a path.

1. Drop edges whose fingerprint occurs only once in the corpus. A document's remaining runs of edges are its *walks*.
2. Find *junctions*: nodes whose occurrences differ in the preceding or following word, or where only some walks end.
3. Join the junctions to the walks to split them into *unitigs*, the nonbranching paths (Minkin, Pham and Medvedev
   2017). Identical edges always belong to identical unitigs, so one row represents a repeat of any length, and the
   number of joins is independent of that length.
4. Reconstruct each unitig's text from its source position and keep the first occurrence of each distinct text.
   Fingerprints and node hashes only generate candidates: words are removed only after an exact text match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    interval_mask,
    flatten_lists,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from plumewatch.llm.corpus_counts import (
    KeyCounts,
    plan_shuffle_layout,
    with_corpus_counts,
)
from plumewatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_group_totals,
    select_keyed_texts,
    settle,
    sliced_udf,
    iter_text_slices,
    sanitize_text,
    join_findings,
)
from plumewatch.llm.words import Words, gram_hashes

_PATHS_SCHEMA = "rank long, variant long, start long, n_edges long, text string"
_SPARE_BITS = 10


def remove_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate spans, adding `n_words`, `n_removed` and `kept_text` (the remaining words joined by single spaces).

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it lies in a span of
    `window` words that also starts earlier, either in a document with a smaller id or in the same document.

    Null and empty texts have no words, and texts shorter than `window` keep all their words. Null ids sort last.
    Different texts with the same id are ordered by hash; identical rows count as one document and get the same result.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    walks_df = settle(find_repeated_walks(docs, window))
    first_unitigs_df = _get_first_occurrences(
        split_into_unitigs(_get_first_occurrences(walks_df), window)
    )
    paths_df = walks_df.withColumn("stays", F.lit(False)).unionByName(
        first_unitigs_df.withColumn("stays", F.lit(True))
    )
    doc_paths_df = settle(
        paths_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "n_edges", "stays")).alias("paths")
        )
    )
    dedup_udf = sliced_udf(
        lambda texts, doc_paths: _remove_duplicate_spans(texts, doc_paths, window),
        "n_words long, n_removed long, kept_text string",
    )
    return join_findings(
        docs,
        doc_paths_df,
        document_key(),
        lambda findings: dedup_udf(sanitize_text(), findings["paths"]),
    )


def find_repeated_walks(docs: DataFrame, window: int) -> DataFrame:
    """Find maximal runs of candidate duplicate edges, with each run's document key, start position and text."""
    keyed_df, layout = plan_shuffle_layout(select_keyed_texts(docs))
    key_bits = [layout.fingerprint_bits(_SPARE_BITS)]
    return with_corpus_counts(
        keyed_df,
        F.col("identity"),
        layout,
        key_bits,
        lambda table: _EdgeBlock(table, window),
        _PATHS_SCHEMA,
    )


def split_into_unitigs(walks_df: DataFrame, window: int) -> DataFrame:
    """Split the walks into unitigs at every junction of their combined graph."""
    walks_df = settle(walks_df.withColumn("walk", F.monotonically_increasing_id()))
    visits_df = walks_df.select("walk", "text").mapInArrow(
        lambda batches: _iter_node_visits(batches, window),
        "node long, turn long, walk long, place long",
    )
    is_junction = (F.min("turn") != F.max("turn")).alias("branches")
    junction_visits_df = join_group_totals(
        visits_df,
        ["node"],
        ["walk"],
        is_junction,
        keep=lambda nodes_df: nodes_df.filter("branches"),
    )
    split_points_df = junction_visits_df.groupBy("walk").agg(
        F.collect_list("place").alias("cuts")
    )
    return walks_df.join(split_points_df, "walk", "left").mapInArrow(
        lambda batches: _split(batches, window), _PATHS_SCHEMA
    )


def _get_first_occurrences(paths_df: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start", "n_edges")).alias(
        "first"
    )
    return paths_df.groupBy("text").agg(first_occurrence).select("first.*", "text")


class _EdgeBlock:
    counted = None

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table, self.window = table, window
        self.words = Words.between_spaces(table["text"].combine_chunks())
        self.edges, _ = self.words.window_starts(window)
        self.keys = [gram_hashes(self.words.hashes(), window)[self.edges]]

    def results(self, key_counts: KeyCounts) -> pa.Table:
        repeated_edges = self.edges[key_counts.per_key() > 1]
        is_path_start = run_start_mask(repeated_edges - np.arange(len(repeated_edges)))
        return pa.table(
            _reconstruct_paths(
                self.table,
                np.zeros(len(self.table), int),
                self.words,
                repeated_edges,
                is_path_start,
                self.window,
            )
        )


def _reconstruct_paths(
    sources: pa.Table | pa.RecordBatch,
    source_starts: np.ndarray,
    words: Words,
    edges: np.ndarray,
    is_path_start: np.ndarray,
    window: int,
) -> dict[str, pa.Array | np.ndarray]:
    """Reconstruct each path's source position and text from its edges and a mask marking each path's first edge."""
    n_edges = np.diff(np.flatnonzero(is_path_start), append=len(edges))
    path_starts = edges[is_path_start]
    n_words = n_edges + window - 1
    source_idx = np.searchsorted(words.offsets, path_starts, side="right") - 1
    return {
        **{name: sources[name].take(source_idx) for name in DOCUMENT_KEY_COLUMNS},
        "start": source_starts[source_idx] + path_starts - words.offsets[source_idx],
        "n_edges": n_edges,
        "text": words.joined(concat_ranges(path_starts, n_words), n_words),
    }


def _iter_node_visits(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per node of each walk. `turn` hashes the preceding and following words, using 0 past either end."""
    for batch in iter_text_slices(batches):
        words = Words.between_spaces(batch["text"])
        hashes = np.insert(words.hashes(), words.offsets, 0)
        starts, counts = words.window_starts(window - 1)
        walk_idx = counts_to_row_indices(counts)
        starts += walk_idx + 1
        yield pa.record_batch(
            {
                "node": gram_hashes(hashes, window - 1)[starts].view(np.int64),
                "turn": (
                    hashes[starts - 1] * GOLDEN_RATIO_64 + hashes[starts + window - 1]
                ).view(np.int64),
                "walk": batch["walk"].take(walk_idx),
                "place": concat_ranges(0, counts),
            }
        )


def _split(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.between_spaces(batch["text"])
        split_points, n_splits = flatten_lists(batch["cuts"])
        is_path_start = np.zeros(len(words), bool)
        is_path_start[words.offsets[:-1]] = is_path_start[
            np.repeat(words.offsets[:-1], n_splits) + split_points.to_numpy()
        ] = True
        edges, _ = words.window_starts(window)
        yield pa.record_batch(
            _reconstruct_paths(
                batch,
                batch["start"].to_numpy(),
                words,
                edges,
                is_path_start[edges],
                window,
            )
        )


def _remove_duplicate_spans(
    texts: pa.Array, doc_paths: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words.between_spaces(texts)
    paths, n_paths = flatten_lists(doc_paths)
    start, n_edges, is_first = (
        field.to_numpy(zero_copy_only=False) for field in paths.flatten()
    )
    start = start + np.repeat(words.offsets[:-1], n_paths)
    end = start + n_edges
    duplicate_starts = np.flatnonzero(
        interval_mask(start, end, len(words))
        & ~interval_mask(start[is_first], end[is_first], len(words))
    )
    keep_mask = ~interval_mask(duplicate_starts, duplicate_starts + window, len(words))
    n_kept = row_sums(keep_mask, words.offsets)
    kept_text = words.joined(np.flatnonzero(keep_mask), n_kept)
    return to_struct_array(
        n_words=words.counts, n_removed=words.counts - n_kept, kept_text=kept_text
    )
